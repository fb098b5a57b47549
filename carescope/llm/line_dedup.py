"""Drop lines that many documents repeat, keeping each in one document.

The seen lines are kept as sorted runs of line hashes, in levels.  Each new batch of documents is merge-joined with the
runs, so that keys seen before add up, and then adds a run of its own: per line key the number of documents that hold it so
far and the largest ``doc_id`` among them.  When ``fanout`` runs lie on a level, they are compacted into one run of the next
level, so the number of runs grows with the logarithm of the number of batches.  All runs are bucketed alike by key:
neither joins nor compaction shuffle them.  In the end the lines are joined with the keys that enough documents hold, and
those that find none stay.  Only hashes and positions are shuffled for that, never line texts.

A line's key is the line without white space at both ends and with A-Z lower-cased.  Keys are compared by two
64-bit hashes.  A null or empty text is one empty line.  ``doc_id`` identifies a document: rows that share an id
are taken for copies and count once.  Rows without an id keep all lines and add none to the runs.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from .common import ascii_lower, work_table

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
KEY = ["h1", "h2"]


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keys(docs: DataFrame, min_length: int) -> DataFrame:
    """One row (doc_id, at, h1, h2) for each line whose key has at least ``min_length`` characters."""
    key = ascii_lower(F.btrim(F.col("line"), F.lit(BLANKS)))
    return (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(lines(F.col("text"))).alias("at", "line"))
        .select("doc_id", "at", key.alias("key"))
        .where(F.char_length("key") >= min_length)
        .select("doc_id", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )


def stored_run(run: DataFrame, buckets: int) -> DataFrame:
    """``run`` written to the shared checkpoint folder, bucketed and sorted by key.

    Buckets need a table; its name is given up at once and its files stay."""
    spark, name = run.sparkSession, f"line_run_{uuid.uuid4().hex}"
    run.write.bucketBy(buckets, *KEY).sortBy(*KEY).option("path", new_work_dir(spark, "line-run")).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


class LineRuns:
    """Levelled sorted runs of line hashes.  Where runs share a key, the newest one has its totals: the largest numbers."""

    def __init__(self, min_length: int = 20, fanout: int = 4):
        self.min_length = min_length
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []
        self.buckets = 0

    def add(self, docs: DataFrame) -> None:
        """Join one batch with the runs and add its own.  No document may be in two batches."""
        self.buckets = self.buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._push(self.joined(docs), 0)

    def joined(self, docs: DataFrame) -> DataFrame:
        """The line keys of a batch with their totals over the batch and all runs."""
        per_doc = line_keys(docs, self.min_length).groupBy(*KEY, "doc_id").agg(F.lit(1).alias("one"))
        batch = per_doc.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        runs = [run for level in self.levels for run in level]
        for i, run in enumerate(runs):
            batch = batch.join(run.select(*KEY, F.col("n_docs").alias(f"n{i}"), F.col("keeper").alias(f"k{i}")).hint("merge"), KEY, "left")
        if not runs:
            return batch
        before = F.greatest(F.lit(0), *[F.col(f"n{i}") for i in range(len(runs))])  # greatest passes over nulls
        keeper = F.greatest("keeper", *[f"k{i}" for i in range(len(runs))])
        return batch.select(*KEY, (F.col("n_docs") + before).alias("n_docs"), keeper.alias("keeper"))

    def _push(self, run: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(stored_run(run, self.buckets))
        if len(self.levels[level]) == self.fanout:
            compacted = self.compacted(self.levels[level])
            self.levels[level] = []
            self._push(compacted, level + 1)

    @staticmethod
    def compacted(runs: list[DataFrame]) -> DataFrame:
        """One row for each key of the runs, with its newest totals."""
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.max("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def repeated(self, min_docs: int) -> DataFrame:
        """Keys that at least ``min_docs`` documents hold, with the document that keeps them."""
        return self.compacted([run.where(F.col("n_docs") >= min_docs) for level in self.levels for run in level])


def dedup_lines(docs: DataFrame, min_length: int = 20, min_docs: int = 3, batches: int = 4, fanout: int = 4) -> DataFrame:
    """``docs`` with deduplicated ``text``, and the columns ``n_lines`` (before) and ``n_dropped``.

    A key of at least ``min_length`` characters found in ``min_docs`` documents or more stays only in the
    document with the largest ``doc_id``, there with all its lines.  Other lines stay.  The corpus enters the
    runs in ``batches`` parts.  Columns of ``docs`` named ``n_lines`` or ``n_dropped`` are replaced.
    """
    runs = LineRuns(min_length, fanout)
    for part in range(batches):
        runs.add(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == part))
    # As a table without buckets, the repeated keys leave Spark free to broadcast them or to split a very common line.
    keys, seen = line_keys(docs, min_length).alias("l"), work_table(runs.repeated(min_docs), "repeated-lines").alias("r")
    same = (F.col("l.h1") == F.col("r.h1")) & (F.col("l.h2") == F.col("r.h2")) & (F.col("l.doc_id") < F.col("r.keeper"))
    dropped = keys.join(seen, same, "left_semi").groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("at").alias("dropped"))

    taken = {c.lower() for c in docs.columns}
    split, stay = (next(n for n in (name + "_" * i for i in range(len(taken) + 1)) if n not in taken) for name in ("lines", "stay"))
    every = F.sequence(F.lit(0), F.size(split) - 1)
    kept = F.when(F.col("f.dropped").isNull(), every).otherwise(F.array_except(every, F.col("f.dropped")))
    text = F.when(F.col("f.dropped").isNull(), F.coalesce("d.text", F.lit(""))).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(split, i)), "\n")
    )
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return (
        docs.alias("d")
        .join(dropped.alias("f"), F.col("d.doc_id") == F.col("f.id"), "left")
        .withColumn(split, lines(F.col("d.text")))
        .withColumn(stay, kept)
        .select(
            *[text.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in names],
            F.size(split).cast("long").alias("n_lines"),
            (F.size(split) - F.size(stay)).cast("long").alias("n_dropped"),
        )
    )
