"""Stream jobs: results equal the batch answer whatever the batching, arrival order or restarts."""

from __future__ import annotations

import itertools
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from conftest import assert_same_rows, data_root

from carescope.streaming import costs as cs
from carescope.streaming import ratings as rs


def _deliver(table, folder: str, pieces: list, start: int = 0) -> None:
    """Write each piece (a row-index list) as its own file, oldest first by modification time."""
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(pieces, start=start):
        path = os.path.join(folder, f"delivery-{i:04d}.parquet")
        pq.write_table(table.take(idx), path)
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))


def _cost_pieces(table, chunks: int = 3) -> list:
    """Per source file, ``chunks`` slices; second releases first, so restated rows often arrive
    before the rows they replace, and copies land in different deliveries."""
    files = sorted(set(table.column("source_file").to_pylist()), key=lambda f: ("release1" in f, f))
    pieces = []
    for f in files:
        idx = pc.indices_nonzero(pc.equal(table.column("source_file"), f)).to_pylist()
        step = max(1, len(idx) // chunks + 1)
        pieces += [idx[i:i + step] for i in range(0, len(idx), step)]
    return pieces


@pytest.fixture(scope="module")
def cost_table(sf_dir):
    return pq.read_table(os.path.join(sf_dir, "hospital_costs.parquet"))


def test_cost_upsert_across_batches_and_restart(spark, cost_table, duck, tmp_path):
    pieces = _cost_pieces(cost_table)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    half = len(pieces) // 2
    _deliver(cost_table, landing, pieces[:half])
    cs.run_cost_upsert(spark, landing, work, max_files_per_trigger=2, with_rollup=True)
    _deliver(cost_table, landing, pieces[half:], start=half)
    curated, rollup = cs.run_cost_upsert(spark, landing, work, max_files_per_trigger=3, with_rollup=True)
    assert_same_rows(curated.read(), duck, cs.COST_STREAM_UPSERT_SQL)
    assert_same_rows(cs.state_rollup_view(rollup.read()), duck, cs.STREAMING_STATE_COST_ROLLUP_SQL)
    # A run with nothing new and a replayed batch change nothing.
    cs.run_cost_upsert(spark, landing, work, with_rollup=True)
    last = max(int(p.rsplit("/v", 1)[1][:12]) for p in curated.version_paths())
    replay = spark.read.parquet(os.path.join(landing, "delivery-0000.parquet"))
    cs.merge_cost_batch(curated, replay, last, rollup)
    assert_same_rows(curated.read(), duck, cs.COST_STREAM_UPSERT_SQL)
    assert_same_rows(cs.state_rollup_view(rollup.read()), duck, cs.STREAMING_STATE_COST_ROLLUP_SQL)


def test_stream_rollup_on_odd_rows(spark, tmp_path):
    import duckdb

    path = os.path.join(data_root(), "odd", "hospital_costs.parquet")
    if not os.path.exists(path):
        pytest.skip("no odd tables")
    table = pq.read_table(path)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _deliver(table, landing, _cost_pieces(table, chunks=2))
    curated, rollup = cs.run_cost_upsert(spark, landing, work, max_files_per_trigger=1, with_rollup=True)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW hospital_costs AS SELECT * FROM read_parquet('{path}')")
    assert_same_rows(curated.read(), con, cs.COST_STREAM_UPSERT_SQL)
    assert_same_rows(cs.state_rollup_view(rollup.read()), con, cs.STREAMING_STATE_COST_ROLLUP_SQL)


def test_arrival_reports_any_batching(spark, cost_table, duck, tmp_path):
    pieces = _cost_pieces(cost_table, chunks=4)[::-1]
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _deliver(cost_table, landing, pieces[:3])
    cs.run_arrival_log(spark, landing, work, max_files_per_trigger=1)
    cs.run_daily_arrivals(spark, landing, work, max_files_per_trigger=2)
    _deliver(cost_table, landing, pieces[3:], start=3)
    log = cs.run_arrival_log(spark, landing, work, max_files_per_trigger=5)
    daily = cs.run_daily_arrivals(spark, landing, work, max_files_per_trigger=4)
    assert_same_rows(cs.late_arrival_report(spark.read.parquet(log)), duck, cs.LATE_ARRIVAL_REPORT_SQL)
    assert_same_rows(cs.daily_arrivals_view(daily.read()), duck, cs.DAILY_ARRIVALS_SQL)


def test_quality_release_merge_idempotent(spark, tables, duck, tmp_path):
    quality = tables.hospital_quality
    work = str(tmp_path / "merge")
    first = rs.quality_release_merge(spark, quality, work)
    assert_same_rows(first, duck, rs.QUALITY_RELEASE_MERGE_SQL)
    store = rs.SnapshotStore(spark, f"{work}/facilities", rs.FACILITY_SCHEMA)
    dates = rs.release_dates(quality)
    # Applying the newest release again changes nothing.
    rs.upsert_release(store, quality.where(quality.release_date == dates[-1]))
    assert_same_rows(store.read(), duck, rs.QUALITY_RELEASE_MERGE_SQL)


def test_rating_changes_release_by_release(spark, sf_dir, duck, tmp_path):
    table = pq.read_table(os.path.join(sf_dir, "hospital_quality.parquet"))
    releases = sorted(set(table.column("release_date").to_pylist()))
    pieces = [pc.indices_nonzero(pc.equal(table.column("release_date"), r)).to_pylist() for r in releases]
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _deliver(table, landing, pieces[:2])
    rs.run_rating_changes(spark, landing, work, max_files_per_trigger=1)
    _deliver(table, landing, pieces[2:], start=2)
    path = rs.run_rating_changes(spark, landing, work, max_files_per_trigger=1)
    assert_same_rows(rs.rating_change_events(spark, path), duck, rs.RATING_CHANGE_EVENTS_SQL)


def test_snapshot_store_ignores_uncommitted_versions(spark, tmp_path):
    from pyspark.sql.types import LongType, StructField, StructType

    from carescope.streaming.snapshots import SnapshotStore

    schema = StructType([StructField("k", LongType()), StructField("y", LongType())])
    root = str(tmp_path / "store")
    store = SnapshotStore(spark, root, schema, F.col("y"))
    store.write(spark.createDataFrame([(1, 2023)], schema), 0, ["2023"])
    store.write(spark.createDataFrame([(2, 2023), (3, 2024)], schema), 1, ["2023", "2024"])
    # A folder left by a crash before its commit, and a replay of a committed batch.
    spark.createDataFrame([(99, 2023)], schema).write.parquet(f"{root}/v{2:012d}-{'0' * 32}/_part=2023")
    store.write(spark.createDataFrame([(98, 2023)], schema), 1, ["2023"])
    fresh = SnapshotStore(spark, root, schema, F.col("y"))
    assert sorted(tuple(r) for r in fresh.read().collect()) == [(2, 2023), (3, 2024)]
    assert sorted(tuple(r) for r in fresh.read(before=1).collect()) == [(1, 2023)]
    assert [tuple(r) for r in fresh.read(parts=["2024"]).collect()] == [(3, 2024)]
    assert fresh.has_version(1) and not fresh.has_version(2)


def test_late_rows_rewrite_only_their_hospitals(spark, tables, tmp_path):
    curated, rollup = cs.cost_stores(spark, str(tmp_path / "work"))
    rows = tables.hospital_costs
    cs.merge_cost_batch(curated, rows, 0, rollup)
    before = {store.root: set(store.version_paths()) for store in (curated, rollup)}
    late = rows.where(F.col("data_year") == 2023).limit(1).withColumn("received_at", F.lit("2031-01-01").cast("timestamp"))
    cs.merge_cost_batch(curated, late, 1, rollup)
    for store in (curated, rollup):
        now = set(store.version_paths())
        assert len(now) == len(before[store.root]) > 32 and len(now - before[store.root]) == 1
    assert curated.read().where("received_at > '2030-01-01'").count() == 1


def test_daily_arrivals_keep_running(spark, cost_table, duck, tmp_path):
    pieces = _cost_pieces(cost_table, chunks=2)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _deliver(cost_table, landing, pieces[:2])
    query = cs.start_daily_arrivals(spark, landing, work, max_files_per_trigger=2, processing_time="1 second")
    try:
        query.processAllAvailable()
        _deliver(cost_table, landing, pieces[2:], start=2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(cs.daily_arrivals_view(cs.daily_store(spark, work).read()), duck, cs.DAILY_ARRIVALS_SQL)


# Made-up ratings: (facility, release, stars).
RATINGS = [("1", "2024-01-31", "3"), ("1", "2024-04-24", "5"), ("1", "2024-07-31", "3"), ("2", "2024-04-24", "2")]


def _releases(spark, wanted):
    rows = [(f, "AK", stars, d) for f, d, stars in RATINGS if d in wanted]
    df = spark.createDataFrame(rows, "facility_id string, state string, hospital_overall_rating string, d string")
    return df.withColumn("release_date", F.to_timestamp("d")).drop("d")


def test_release_in_two_parts(spark, tmp_path):
    """Rows that arrive after others of their release are merged too."""
    work, whole = str(tmp_path / "work"), _releases(spark, ["2024-04-24"])
    rs.quality_release_merge(spark, whole.where("facility_id = '1'"), work)
    merged = rs.quality_release_merge(spark, whole.where("facility_id = '2'"), work)
    assert sorted((r.facility_id, r.overall_rating) for r in merged.collect()) == [("1", 5), ("2", 2)]


@pytest.mark.parametrize("order", list(itertools.permutations(sorted({d for _, d, _ in RATINGS}))))
def test_releases_in_any_order(spark, tmp_path, order):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for i, release in enumerate(order):
        merged = rs.quality_release_merge(spark, _releases(spark, order[: i + 1]), work)
        _releases(spark, [release]).coalesce(1).write.mode("append").parquet(landing)
        path = rs.run_rating_changes(spark, landing, work)
    assert sorted((r.facility_id, r.overall_rating, str(r.last_release.date())) for r in merged.collect()) == [
        ("1", 3, "2024-07-31"), ("2", 2, "2024-04-24")]
    events = [(r.facility_id, str(r.release_date.date()), r.previous_rating, r.new_rating)
              for r in rs.rating_change_events(spark, path).collect()]
    assert sorted(events) == [("1", "2024-04-24", 3, 5), ("1", "2024-07-31", 5, 3)]
