"""Writers for curated tables and result files.

Every write goes to a folder that does not exist yet (``errorifexists``), so a job never deletes
data it did not create; callers take fresh folders from :func:`carescope.session.new_work_dir`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet under a new folder, optionally partitioned; returns ``path``."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_table` back with its declared column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
