"""Versioned Parquet snapshots: the curated tables that streams merge into.

A stream's ``foreachBatch`` sink merges micro-batch ``b`` into the table and writes the result as a new version
folder for ``b``; the version counts once rows naming it are appended to the store's commit log (a small Parquet
table written by Spark after the version's own write has committed).  Batches come in order, so a batch replayed
after a restart is known by its number and skipped, and a folder left half-written by a crash is never in the log:
a restart neither loses nor doubles rows.  Nothing is deleted: old versions stay until their owner removes them.

A table can be split into parts by an expression over its columns.  Each part has its own chain of versions, and a
batch rewrites only the parts it touches, all of them in one write.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_LOG_SCHEMA = StructType([
    StructField("batch", LongType()),
    StructField("part", StringType()),
    StructField("path", StringType()),
])
_WHOLE = "all"
#: Versions of a part that are remembered: the newest, and the one that a replay of its batch starts from.
_KEPT = 2


@dataclass
class SnapshotStore:
    """Versions of one table under ``root``; ``split`` is the optional expression that names a row's part.

    The commit log is read once per store object and extended by its own commits: one stream query is the only
    writer of its store.  The split must stay the same for the life of a store.
    """

    spark: SparkSession
    root: str
    schema: StructType
    split: Column | None = None
    _known: dict[str, list[tuple[int, str]]] | None = field(default=None, repr=False)

    @property
    def _log(self) -> str:
        return f"{self.root}/commits"

    def _commits(self) -> dict[str, list[tuple[int, str]]]:
        """The newest versions (batch, path) of every part, oldest first."""
        if self._known is None:
            self._known = {}
            newest = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("batch")))
            try:
                log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log).withColumn("nth", newest)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                return self._known  # nothing has been committed yet
            for r in log.where(F.col("nth") <= _KEPT).orderBy("batch").collect():
                self._remember(r["batch"], r["part"], r["path"])
        return self._known

    def _remember(self, batch: int, part: str, path: str) -> None:
        self._known[part] = [*self._known.get(part, []), (batch, path)][-_KEPT:]

    def parts(self, rows: DataFrame) -> list[str]:
        """The parts that ``rows`` belong to."""
        if self.split is None:
            return [_WHOLE]
        return sorted(r[0] for r in rows.select(self.split.cast("string")).distinct().collect())

    def version_paths(self, before: int | None = None, parts: Collection[str] | None = None) -> list[str]:
        """Paths of the newest committed version of each part (default: of all) older than batch ``before``."""
        found = []
        for part, versions in self._commits().items():
            older = [path for batch, path in versions if before is None or batch < before]
            if older and (parts is None or part in parts):
                found.append(older[-1])
        return found

    def read(self, before: int | None = None, parts: Collection[str] | None = None) -> DataFrame:
        """The table, or some of its parts, as of the last batch before ``before`` (default: the newest)."""
        paths = self.version_paths(before, parts)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.schema.fieldNames())

    def has_version(self, batch: int) -> bool:
        """Whether ``batch`` has been committed."""
        return batch < self.next_batch()

    def next_batch(self) -> int:
        """The number after the newest committed batch."""
        return max((versions[-1][0] for versions in self._commits().values()), default=-1) + 1

    def write(self, df: DataFrame, batch: int, parts: Collection[str] = (_WHOLE,)) -> None:
        """Commit ``df`` as the version of ``batch`` of ``parts``, unless that batch has been committed.

        ``df`` replaces these parts: it holds all their rows, at least one for each, and none of other parts."""
        if self.has_version(batch):
            return
        path = f"{self.root}/v{batch:012d}-{uuid.uuid4().hex}"
        rows = df.select(*self.schema.fieldNames())
        if self.split is None:
            rows.write.mode("errorifexists").parquet(path)
            written = {_WHOLE: path}
        else:
            # Rebalancing gives each part few files, and a large part more than one task.
            rows = rows.withColumn("_part", self.split.cast("string")).hint("rebalance", "_part")
            rows.write.mode("errorifexists").partitionBy("_part").parquet(path)
            written = {part: f"{path}/_part={part}" for part in parts}
        entries = [(batch, part, where) for part, where in written.items()]
        self.spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log)
        for entry in entries:
            self._remember(*entry)
