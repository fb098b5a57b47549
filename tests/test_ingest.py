"""Load jobs, quarantine, code-list validation and the cleaning audit."""

from __future__ import annotations

import os

from conftest import assert_same_rows
from pyspark.sql import functions as F

from carescope import jobs
from carescope.plans import ingest


def test_curated_costs_match_oracle(tables, duck):
    assert_same_rows(ingest.curated_costs(tables.hospital_costs), duck, ingest.INGEST_HOSPITAL_COSTS_SQL)


def test_curated_costs_come_sorted_for_the_partitioned_write(tables):
    sorts = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Sort [")
    rows = ingest.curated_costs(tables.hospital_costs)
    assert sorts(rows.sortWithinPartitions("data_year")) == sorts(rows)


def test_curated_costs_have_unique_keys_and_are_idempotent(tables):
    once = ingest.curated_costs(tables.hospital_costs)
    assert once.groupBy("rndrng_prvdr_ccn", "drg_cd", "data_year").count().where("count > 1").count() == 0
    twice = ingest.curated_costs(once.unionByName(tables.hospital_costs.limit(500)))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_ingest_job_writes_partitioned_table_and_quarantine(spark, sf_dir, duck):
    df = jobs.ingest_hospital_costs(spark, sf_dir)
    assert_same_rows(df, duck, ingest.INGEST_HOSPITAL_COSTS_SQL)
    files = df.inputFiles()
    assert files and all("data_year=" in f for f in files)
    quarantine_dir = os.path.join(os.path.dirname(os.path.dirname(os.path.dirname(files[0]))), "cost_quarantine")
    written = spark.read.parquet(quarantine_dir)
    assert_same_rows(written, duck, ingest.COST_QUARANTINE_SQL)


def test_cost_quarantine(spark, sf_dir, duck):
    assert_same_rows(jobs.cost_quarantine(spark, sf_dir), duck, ingest.COST_QUARANTINE_SQL)


def test_cost_reference_check(tables, duck):
    df = ingest.cost_reference_check(tables.hospital_costs, tables.drg_codes, tables.state_codes)
    assert_same_rows(df, duck, ingest.COST_REFERENCE_CHECK_SQL, allow_empty=True)


def test_community_ingest(spark, sf_dir, duck):
    df = jobs.ingest_community_vulnerability(spark, sf_dir)
    assert_same_rows(df, duck, ingest.INGEST_COMMUNITY_VULNERABILITY_SQL)
    for c in ("rpl_themes", "ep_pov150", "ep_age17"):
        assert df.where(F.col(c) == -999).count() == 0


def test_quality_ingest(spark, sf_dir, duck):
    df = jobs.ingest_hospital_quality(spark, sf_dir)
    assert_same_rows(df, duck, ingest.INGEST_HOSPITAL_QUALITY_SQL)
    assert all("release_date=" in f for f in df.inputFiles())
    assert df.groupBy("facility_id", "release_date").count().where("count > 1").count() == 0


def test_quality_snapshot(tables, duck):
    assert_same_rows(ingest.quality_snapshot(tables.hospital_quality), duck, ingest.QUALITY_SNAPSHOT_SQL)


def test_cleaning_audit(tables, duck):
    df = ingest.cleaning_audit(tables.hospital_costs, tables.community_vulnerability, tables.hospital_quality)
    assert_same_rows(df, duck, ingest.CLEANING_AUDIT_SQL)
    assert df.count() == 10


def test_cleaning_audit_counts_versions_within_a_file(spark, tables):
    row = spark.createDataFrame(tables.hospital_costs.limit(1).collect(), tables.hospital_costs.schema)
    restated = row.withColumn("tot_dschrgs", (F.coalesce("tot_dschrgs", F.lit(0)) + 1).cast(row.schema["tot_dschrgs"].dataType))
    unnamed = row.withColumn("source_file", F.lit(None).cast("string"))
    costs = row.union(row).union(restated).union(unnamed)
    audit = ingest.cleaning_audit(costs, tables.community_vulnerability, tables.hospital_quality)
    found = {r.rule: r.affected for r in audit.where("table_name = 'hospital_costs'").collect()}
    assert (found["exact_repeat"], found["superseded"]) == (1, 2)
