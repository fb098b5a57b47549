"""Helpers shared by the corpus operators: work tables, size-checked broadcasts and ASCII lower case."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ..session import new_work_dir

#: Bytes up to which a work table may be broadcast; larger ones are joined by a shuffle.
BROADCAST_BYTES = 64 << 20
#: What a row takes beside its texts and arrays.
ROW_BYTES = 64


def work_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    It cuts the lineage: a lost executor costs no recomputation of what led to ``df``.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``table`` marked for broadcast if its rows take at most ``max_bytes``, else as it is.

    The bytes are summed over all rows, with those of texts and of arrays of texts or numbers."""
    size = F.lit(ROW_BYTES)
    for field in table.schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            size += F.coalesce(F.octet_length(value), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            texts = isinstance(field.dataType.elementType, StringType)
            size += F.coalesce(F.octet_length(F.array_join(value, "")) if texts else F.lit(0), F.lit(0))
            size += F.greatest(F.size(value), F.lit(0)) * 8
    total = table.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(table) if total <= max_bytes else table


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged.

    ``lower`` does that for pure ASCII text, and much faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
