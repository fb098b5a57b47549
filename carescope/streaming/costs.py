"""Cost releases read as a stream.

* :func:`run_cost_upsert` keeps the curated cost table current: each micro-batch is resolved to its
  own winners per key (map-side partial aggregation), then merged with the current version of the
  table's parts (service year and hospital hash) that the batch touches; a row older than the stored
  version of its key loses the merge and is ignored.  With ``with_rollup`` it also keeps the per-state payment
  rollup current by *retraction*: for every key a batch touches, the stored version's
  contribution is subtracted and the winner's added, at (state, year, hospital) grain.
* :func:`run_arrival_log` appends every delivered row's file and arrival time to an append-only
  log through Spark's exactly-once Parquet sink; :func:`late_arrival_report` aggregates it.
* :func:`run_daily_arrivals` counts rows per UTC calendar day and file with Spark's own windowed
  streaming aggregation.  There is no watermark, so a row arriving late still lands in its day.

The ``run_*`` jobs read with ``trigger(availableNow=True)``: they process what has arrived, in
batches of ``max_files_per_trigger`` files, and stop; run again with the same ``work`` folder to
continue.  The ``start_*`` functions return the running query instead, and with
``processing_time`` (such as ``"5 minutes"``) keep it running on that interval.
Progress lives in the stream checkpoint under ``work`` and results in versioned snapshots
(:mod:`carescope.streaming.snapshots`), so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from ..functions.measures import decimal, ratio, utc_date, whole_days_between
from ..operators.current import latest_version
from ..plans import sqltext as q
from ..schemas import COST_KEY, COST_VERSION_ORDER, SCHEMAS
from ..session import checkpoint_root
from .snapshots import SnapshotStore

CCN = "rndrng_prvdr_ccn"
STATE = "rndrng_prvdr_state_abrvtn"
CURATED_COLUMNS = [CCN, "drg_cd", "data_year", STATE, "tot_dschrgs", "avg_tot_pymt_amt", "source_file", "received_at"]
CURATED_SCHEMA = StructType([SCHEMAS["hospital_costs"][c] for c in CURATED_COLUMNS])
ROLLUP_SCHEMA = StructType([
    StructField("state", SCHEMAS["hospital_costs"][STATE].dataType),
    StructField("data_year", SCHEMAS["hospital_costs"]["data_year"].dataType),
    StructField(CCN, SCHEMAS["hospital_costs"][CCN].dataType),
    StructField("live_rows", LongType()),
    StructField("counted_rows", LongType()),
    StructField("patients", LongType()),
    StructField("paid_rows", LongType()),
    StructField("paid_weighted", DecimalType(38, 2)),
])
#: Parts of a service year's rows; a late row rewrites one of them.
HOSPITAL_PARTS = 32
LATE_AFTER_DAYS = 30
#: Files up to which their first arrivals are broadcast.
BROADCAST_FILES = 100_000


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path`` (file or folder); the file stream source accepts a glob
    where it would reject a single file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def start_with_trigger(writer: DataStreamWriter, processing_time: str | None) -> StreamingQuery:
    """Start ``writer`` on a processing-time interval, or (``None``) once over what has arrived."""
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start()


def read_cost_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``hospital_costs`` rows from a file or folder of Parquet files, read as a stream."""
    reader = spark.readStream.schema(SCHEMAS["hospital_costs"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_glob(source))


# ---------------------------------------------------------------------------------------------
# Upsert with retraction


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    s = F.lit(sign).cast("bigint")
    dis, pay = F.col("tot_dschrgs"), F.col("avg_tot_pymt_amt")
    return rows.select(
        F.col(STATE).alias("state"), "data_year", CCN,
        s.alias("live_rows"),
        (s * dis.isNotNull().cast("bigint")).alias("counted_rows"),
        (s * F.coalesce(dis, F.lit(0))).alias("patients"),
        (s * (dis.isNotNull() & pay.isNotNull()).cast("bigint")).alias("paid_rows"),
        (F.coalesce(pay * dis, F.lit(0)) * s).cast(DecimalType(38, 2)).alias("paid_weighted"),
    )


def _sum_contributions(rows: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("live_rows", "counted_rows", "patients", "paid_rows")]
    out = rows.groupBy("state", "data_year", CCN).agg(
        *sums, F.sum("paid_weighted").cast(DecimalType(38, 2)).alias("paid_weighted")
    )
    return out.where((F.col("live_rows") != 0) | (F.col("counted_rows") != 0) | (F.col("paid_rows") != 0))


def merge_cost_batch(curated: SnapshotStore, batch: DataFrame, batch_id: int,
                     rollup: SnapshotStore | None = None) -> None:
    """Merge one micro-batch into the curated table (and the rollup) as version ``batch_id``.

    Only the parts that hold the batch's hospitals and years are read and rewritten."""
    if curated.has_version(batch_id) and (rollup is None or rollup.has_version(batch_id)):
        return
    winners = latest_version(batch.select(*CURATED_COLUMNS), COST_KEY, COST_VERSION_ORDER).persist()
    try:
        parts = curated.parts(winners)
        if not parts:
            return
        # The first batch of all its parts has nothing to merge with: its winners are the table.
        first = not curated.version_paths(batch_id, parts)
        before = curated.read(batch_id, parts)
        merged = winners if first else latest_version(before.unionByName(winners), COST_KEY, COST_VERSION_ORDER)
        if rollup is not None:
            touched = winners.select(*COST_KEY)
            new = winners if first else merged.join(touched, list(COST_KEY), "left_semi")
            changed = rollup.read(batch_id, parts).unionByName(_contributions(new, 1))
            if not first:
                old = before.join(touched, list(COST_KEY), "left_semi")
                changed = changed.unionByName(_contributions(old, -1))
            rollup.write(_sum_contributions(changed), batch_id, parts)
        curated.write(merged, batch_id, parts)
    finally:
        winners.unpersist()


def cost_stores(spark: SparkSession, work: str) -> tuple[SnapshotStore, SnapshotStore]:
    """The curated table and the rollup, both split by service year and a hash of the hospital."""
    part = F.concat_ws("-", "data_year", F.pmod(F.xxhash64(CCN), F.lit(HOSPITAL_PARTS)))
    return (SnapshotStore(spark, f"{work}/hospital_costs", CURATED_SCHEMA, part),
            SnapshotStore(spark, f"{work}/state_rollup", ROLLUP_SCHEMA, part))


def start_cost_upsert(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                      with_rollup: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start merging the cost files under ``source`` into the stores under ``work``.

    Give each query its own ``work`` folder: versions are named by the query's batch numbers.
    """
    curated, rollup = cost_stores(spark, work)
    keep_rollup = rollup if with_rollup else None
    writer = (
        read_cost_stream(spark, source, max_files_per_trigger).writeStream
        .foreachBatch(lambda df, batch_id: merge_cost_batch(curated, df, batch_id, keep_rollup))
        .option("checkpointLocation", f"{work}/{'rollup' if with_rollup else 'upsert'}_checkpoint")
    )
    return start_with_trigger(writer, processing_time)


def run_cost_upsert(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                    with_rollup: bool = False) -> tuple[SnapshotStore, SnapshotStore]:
    """Process every cost file that has arrived under ``source``; returns the two stores."""
    start_cost_upsert(spark, source, work, max_files_per_trigger, with_rollup).awaitTermination()
    return cost_stores(spark, work)


COST_STREAM_UPSERT_SQL = f"""
WITH {q.current_costs(None)}
SELECT {", ".join(CURATED_COLUMNS)} FROM cur
"""


def state_rollup_view(rollup: DataFrame) -> DataFrame:
    """Per (state, year) from the hospital-grain contributions: patients, hospitals with a
    current row, and the exactly rounded discharge-weighted payment."""
    counted, paid = F.sum("counted_rows") > 0, F.sum("paid_rows") > 0
    patients = F.when(counted, F.sum("patients"))
    return rollup.groupBy("state", "data_year").agg(
        patients.alias("total_patients"),
        F.count(F.when(F.col("live_rows") > 0, F.lit(1))).alias("num_hospitals"),
        decimal(ratio(F.when(paid, F.sum("paid_weighted")), patients, 2), 20, 2).alias("avg_payment"),
    ).where(F.col("num_hospitals") > 0)


STREAMING_STATE_COST_ROLLUP_SQL = f"""
WITH {q.current_costs(None)}
SELECT rndrng_prvdr_state_abrvtn AS state, data_year,
       CAST(SUM(tot_dschrgs) AS BIGINT) AS total_patients,
       CAST(COUNT(DISTINCT rndrng_prvdr_ccn) AS BIGINT) AS num_hospitals,
       CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS avg_payment
FROM cur GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------------------------
# Arrivals


def start_arrival_log(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start appending each arriving row's ``source_file, received_at`` to the log under ``work``."""
    writer = (
        read_cost_stream(spark, source, max_files_per_trigger)
        .select("source_file", "received_at")
        .writeStream.format("parquet").outputMode("append")
        .option("path", f"{work}/arrivals")
        .option("checkpointLocation", f"{work}/arrivals_checkpoint")
    )
    return start_with_trigger(writer, processing_time)


def run_arrival_log(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> str:
    """Append the rows that have arrived to the arrival log; returns the log's path."""
    start_arrival_log(spark, source, work, max_files_per_trigger).awaitTermination()
    return f"{work}/arrivals"


def late_arrival_report(arrivals: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per file: rows, first arrival, rows more than ``late_after_days`` after it, longest delay.

    The first arrivals, one row per file, are computed once and broadcast, so that no file's rows are gathered
    in one task; beyond ``BROADCAST_FILES`` files a shuffle spreads the rows well.
    """
    checkpoint_root(arrivals.sparkSession)
    first = arrivals.groupBy("source_file").agg(F.min("received_at").alias("first_received")).checkpoint()
    if first.count() <= BROADCAST_FILES:
        first = F.broadcast(first)
    limit = F.col("first_received") + F.make_dt_interval(F.lit(late_after_days))
    return (
        arrivals.join(first, "source_file")
        .groupBy("source_file", "first_received")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.sum((F.col("received_at") > limit).cast("bigint")).alias("late_rows"),
             F.max("received_at").alias("last_received"))
        .select("source_file", "rows", "first_received", "late_rows",
                whole_days_between("first_received", "last_received").alias("max_delay_days"))
    )


LATE_ARRIVAL_REPORT_SQL = f"""
WITH f AS (SELECT source_file, MIN(received_at) AS first_received FROM hospital_costs GROUP BY 1)
SELECT h.source_file, CAST(COUNT(*) AS BIGINT) AS rows, f.first_received,
       CAST(SUM(CASE WHEN h.received_at > f.first_received + INTERVAL {LATE_AFTER_DAYS} DAY THEN 1 ELSE 0 END) AS BIGINT)
         AS late_rows,
       CAST(floor((epoch_us(MAX(h.received_at)) - epoch_us(f.first_received)) / 86400000000) AS BIGINT) AS max_delay_days
FROM hospital_costs h JOIN f ON h.source_file = f.source_file
GROUP BY h.source_file, f.first_received
"""

DAILY_SCHEMA = StructType([
    StructField("day", SCHEMAS["hospital_costs"]["received_at"].dataType),
    StructField("source_file", SCHEMAS["hospital_costs"]["source_file"].dataType),
    StructField("rows", LongType()),
    StructField("patients", LongType()),
])


def _replace_by_key(store: SnapshotStore, updates: DataFrame, batch_id: int, key: list[str]) -> None:
    if store.has_version(batch_id):
        return
    before = store.read(before=batch_id)
    store.write(before.join(updates, key, "left_anti").unionByName(updates.select(*before.columns)), batch_id)


def daily_store(spark: SparkSession, work: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{work}/daily_arrivals", DAILY_SCHEMA)


def start_daily_arrivals(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start the windowed stream count of rows and patients per arrival day and file."""
    store = daily_store(spark, work)
    counts = (
        read_cost_stream(spark, source, max_files_per_trigger)
        .groupBy(F.window("received_at", "1 day").start.alias("day"), "source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("tot_dschrgs").alias("patients"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: _replace_by_key(store, df, batch_id, ["day", "source_file"]))
        .option("checkpointLocation", f"{work}/daily_checkpoint")
    )
    return start_with_trigger(writer, processing_time)


def run_daily_arrivals(spark: SparkSession, source: str, work: str,
                       max_files_per_trigger: int | None = None) -> SnapshotStore:
    """Count the rows that have arrived per day and file; returns the store of counts."""
    start_daily_arrivals(spark, source, work, max_files_per_trigger).awaitTermination()
    return daily_store(spark, work)


def daily_arrivals_view(daily: DataFrame) -> DataFrame:
    """The stored counts with the window start as a UTC calendar date."""
    return daily.select(utc_date("day").alias("day"), "source_file", "rows", "patients")


DAILY_ARRIVALS_SQL = """
SELECT CAST(CAST(received_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day, source_file,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(tot_dschrgs) AS BIGINT) AS patients
FROM hospital_costs GROUP BY 1, 2
"""
