"""Readers for the study's inputs.

Parquet, ORC and JSON are read with the declared schema.  CSV is read with its header as text and
then cast column by column by name, because Spark applies a CSV schema by position and the public
files do not promise a column order.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schemas import SCHEMAS


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one input with a declared schema (never inferred)."""
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).format(fmt).load(path)


def read_hospital_costs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, SCHEMAS["hospital_costs"], fmt)


def read_hospital_quality(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, SCHEMAS["hospital_quality"], fmt)


def read_community_vulnerability(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, SCHEMAS["community_vulnerability"], fmt)


def read_drg_codes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, SCHEMAS["drg_codes"], fmt)


def read_state_codes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, SCHEMAS["state_codes"], fmt)


@dataclass
class StudyTables:
    """The inputs of one study, read lazily from a folder holding ``<name>.<fmt>`` per table."""

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.{self.fmt}")

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), SCHEMAS[name], self.fmt)
        return self._cache[name]

    @property
    def hospital_costs(self) -> DataFrame:
        return self.table("hospital_costs")

    @property
    def hospital_quality(self) -> DataFrame:
        return self.table("hospital_quality")

    @property
    def community_vulnerability(self) -> DataFrame:
        return self.table("community_vulnerability")

    @property
    def drg_codes(self) -> DataFrame:
        return self.table("drg_codes")

    @property
    def state_codes(self) -> DataFrame:
        return self.table("state_codes")

    @property
    def zip_counties(self) -> DataFrame:
        return self.table("zip_counties")
