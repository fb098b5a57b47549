"""Quarterly rating releases applied in turn.

* :func:`quality_release_merge` upserts each release, oldest first, into a facility table keyed by
  ``facility_id``: a facility keeps the values of the latest release it appears in, and one
  missing from a later release keeps its last values.  Applying a release again changes nothing, and a
  release may be delivered in parts.
* :func:`run_rating_changes` reads releases as a stream and appends each facility's appearances to Spark's
  exactly-once Parquet sink.  :func:`rating_change_events` compares consecutive appearances, whatever order they
  arrived in, so a release that comes late changes the events around it instead of being lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from ..functions.cleaning import clean_state, parse_rating
from ..operators.current import latest_version
from ..schemas import SCHEMAS
from .costs import exact_glob, start_with_trigger
from .snapshots import SnapshotStore

FACILITY_SCHEMA = StructType([
    StructField("facility_id", StringType()),
    StructField("state", StringType()),
    StructField("overall_rating", IntegerType()),
    StructField("last_release", TimestampType()),
])


def release_dates(quality: DataFrame) -> list:
    """The distinct release dates, oldest first (a handful per year)."""
    return [r[0] for r in quality.select("release_date").distinct().orderBy("release_date").collect()]


def facility_rows(release: DataFrame) -> DataFrame:
    return release.select(
        "facility_id", clean_state("state").alias("state"),
        parse_rating("hospital_overall_rating").alias("overall_rating"),
        F.col("release_date").alias("last_release"),
    )


def upsert_release(store: SnapshotStore, release: DataFrame) -> None:
    """Merge one release's rows into the newest facility table.

    Rows merged before change nothing, and rows that arrive after others of their release are not lost."""
    merged = latest_version(store.read().unionByName(facility_rows(release)), ["facility_id"], ["last_release"])
    store.write(merged, store.next_batch())


def quality_release_merge(spark: SparkSession, quality: DataFrame, work: str) -> DataFrame:
    """Apply every release in ``quality`` to the facility table under ``work``, and return it.

    A release may arrive after newer ones: a facility keeps the latest release it appears in."""
    store = SnapshotStore(spark, f"{work}/facilities", FACILITY_SCHEMA)
    for release in release_dates(quality):
        upsert_release(store, quality.where(F.col("release_date") == F.lit(release)))
    return store.read()


_CLEAN_RATING = """CASE WHEN trim(hospital_overall_rating) IN ('1','2','3','4','5')
              THEN CAST(trim(hospital_overall_rating) AS INTEGER) END"""

QUALITY_RELEASE_MERGE_SQL = f"""
SELECT facility_id, upper(trim(state)) AS state, {_CLEAN_RATING} AS overall_rating, release_date AS last_release
FROM hospital_quality
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY release_date DESC) = 1
"""


# ---------------------------------------------------------------------------------------------
# Rating changes as a stream

APPEARANCE_SCHEMA = StructType([
    StructField("facility_id", StringType()),
    StructField("release_date", TimestampType()),
    StructField("rating", IntegerType()),
])


def start_rating_changes(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start streaming rating releases from ``source`` into facility appearances under ``work``."""
    reader = spark.readStream.schema(SCHEMAS["hospital_quality"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    appearances = reader.parquet(exact_glob(source)).select(
        "facility_id", "release_date", parse_rating("hospital_overall_rating").alias("rating")
    )
    writer = (
        appearances.writeStream.format("parquet").outputMode("append")
        .option("path", f"{work}/appearances").option("checkpointLocation", f"{work}/appearances_checkpoint")
    )
    return start_with_trigger(writer, processing_time)


def run_rating_changes(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> str:
    """Stream the releases that have arrived into appearances; returns their path."""
    start_rating_changes(spark, source, work, max_files_per_trigger).awaitTermination()
    return f"{work}/appearances"


def rating_change_events(spark: SparkSession, path: str) -> DataFrame:
    """Every change of a facility's rating between consecutive releases it appears in."""
    seen = spark.read.schema(APPEARANCE_SCHEMA).parquet(path).dropDuplicates(["facility_id", "release_date"])
    turn = Window.partitionBy("facility_id").orderBy("release_date")
    compared = seen.select(
        "facility_id", "release_date",
        F.lag("release_date").over(turn).alias("previous_release"),
        F.lag("rating").over(turn).alias("previous_rating"),
        F.col("rating").alias("new_rating"),
    )
    changed = ~F.col("previous_rating").eqNullSafe(F.col("new_rating"))
    return compared.where(F.col("previous_release").isNotNull() & changed)


RATING_CHANGE_EVENTS_SQL = f"""
WITH a AS (SELECT DISTINCT facility_id, release_date, {_CLEAN_RATING} AS rating FROM hospital_quality),
l AS (SELECT facility_id, release_date, rating,
             lag(release_date) OVER (PARTITION BY facility_id ORDER BY release_date) AS previous_release,
             lag(rating) OVER (PARTITION BY facility_id ORDER BY release_date) AS previous_rating FROM a)
SELECT facility_id, release_date, previous_release, previous_rating, rating AS new_rating FROM l
WHERE previous_release IS NOT NULL AND previous_rating IS DISTINCT FROM rating
"""
