"""One entry point per analysis: ``job(spark, folder)`` reads the study's tables from ``folder``
(one ``<table>.parquet`` per input) and returns the result DataFrame with default parameters.

Use the functions in :mod:`carescope.plans` directly to pass other parameters or DataFrames.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .plans import analyses, breakdowns, comparisons, exports, findings, ingest, matching, models, regions, statistics, trends, uncertainty
from .schemas import HOSPITAL_COSTS
from .session import new_work_dir
from .sources.tables import StudyTables
from .sources.writers import read_written, write_table
from .streaming import costs as cost_streams
from .streaming import ratings as rating_streams


def _t(spark: SparkSession, folder: str) -> StudyTables:
    return StudyTables(spark, folder)


# Reusable rollups --------------------------------------------------------------------------


def state_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.state_cost_rollup(_t(spark, folder).hospital_costs)


def state_community_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.state_community_rollup(_t(spark, folder).community_vulnerability)


def state_quality_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.state_quality_rollup(_t(spark, folder).hospital_quality)


# The eleven analyses -----------------------------------------------------------------------


def condition_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.condition_prevalence(_t(spark, folder).hospital_costs)


def state_cost_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.state_cost_ranking(_t(spark, folder).hospital_costs)


def area_cost_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.area_cost_breakdown(_t(spark, folder).hospital_costs)


def state_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analyses.state_comparison(t.hospital_costs, t.community_vulnerability)


def state_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analyses.state_scorecard(t.hospital_costs, t.community_vulnerability, t.hospital_quality)


def peer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analyses.peer_comparison(t.hospital_costs, t.community_vulnerability, t.hospital_quality)


def rural_premium(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.rural_premium(_t(spark, folder).hospital_costs)


def cost_vs_vulnerability(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analyses.cost_vs_vulnerability(t.hospital_costs, t.community_vulnerability)


def vulnerability_vs_quality(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analyses.vulnerability_vs_quality(t.community_vulnerability, t.hospital_quality)


def cost_vs_quality(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analyses.cost_vs_quality(t.hospital_costs, t.hospital_quality)


def volume_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.volume_efficiency(_t(spark, folder).hospital_costs)


def state_cost_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return uncertainty.state_cost_intervals(_t(spark, folder).hospital_costs)


def matched_rural_premium(spark: SparkSession, folder: str) -> DataFrame:
    return matching.matched_rural_premium(_t(spark, folder).hospital_costs, new_work_dir(spark, "matched_rural_premium"))


# Load jobs and validation ------------------------------------------------------------------


def ingest_hospital_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated cost table and its quarantine; return the curated table."""
    t = _t(spark, folder)
    paths = ingest.load_hospital_costs(spark, t.hospital_costs, new_work_dir(spark, "ingest_hospital_costs"))
    return read_written(spark, paths["hospital_costs"], HOSPITAL_COSTS)


def cost_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantined current cost rows to their own table and return it."""
    rows = ingest.cost_quarantine(_t(spark, folder).hospital_costs)
    path = write_table(rows, os.path.join(new_work_dir(spark, "cost_quarantine"), "cost_quarantine"))
    return read_written(spark, path, ingest.QUARANTINE_SCHEMA)


def cost_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ingest.cost_reference_check(t.hospital_costs, t.drg_codes, t.state_codes)


def ingest_community_vulnerability(spark: SparkSession, folder: str) -> DataFrame:
    path = ingest.load_community_vulnerability(
        _t(spark, folder).community_vulnerability, new_work_dir(spark, "ingest_community_vulnerability")
    )
    return read_written(spark, path, ingest.CLEAN_COMMUNITY_SCHEMA)


def ingest_hospital_quality(spark: SparkSession, folder: str) -> DataFrame:
    path = ingest.load_hospital_quality(
        _t(spark, folder).hospital_quality, new_work_dir(spark, "ingest_hospital_quality")
    )
    return read_written(spark, path, ingest.CLEAN_QUALITY_SCHEMA)


def quality_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.quality_snapshot(_t(spark, folder).hospital_quality)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ingest.cleaning_audit(t.hospital_costs, t.community_vulnerability, t.hospital_quality)


# Breakdowns by condition, area, hospital, release and history -----------------------------


def state_condition_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.state_condition_ranking(_t(spark, folder).hospital_costs)


def condition_spread(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.condition_spread(_t(spark, folder).hospital_costs)


def rural_premium_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.rural_premium_by_condition(_t(spark, folder).hospital_costs)


def area_cost_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.area_cost_by_state(_t(spark, folder).hospital_costs)


def state_vs_national_gap(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.state_vs_national_gap(_t(spark, folder).hospital_costs)


def payment_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.payment_outliers(_t(spark, folder).hospital_costs)


def condition_prevalence_by_code(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return breakdowns.condition_prevalence_by_code(t.hospital_costs, t.drg_codes)


def body_system_costs(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return breakdowns.body_system_costs(t.hospital_costs, t.drg_codes)


def charge_to_payment_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.charge_to_payment_by_state(_t(spark, folder).hospital_costs)


def program_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.program_share_by_state(_t(spark, folder).hospital_costs)


def yearly_state_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.yearly_state_cost_trend(_t(spark, folder).hospital_costs)


def regional_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return breakdowns.regional_cost_rollup(t.hospital_costs, t.state_codes)


def hospital_volume_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.hospital_volume_top_k(_t(spark, folder).hospital_costs)


def hospital_payment_rank_in_state(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.hospital_payment_rank_in_state(_t(spark, folder).hospital_costs)


def area_mix_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.area_mix_by_state(_t(spark, folder).hospital_costs)


def hospital_cost_quality(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return breakdowns.hospital_cost_quality(t.hospital_costs, t.hospital_quality)


def facility_link(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return breakdowns.facility_link(t.hospital_costs, t.hospital_quality)


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.rating_distribution(_t(spark, folder).hospital_quality)


def rating_gap_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.rating_gap_reasons(_t(spark, folder).hospital_quality)


def condition_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.condition_name_variants(_t(spark, folder).hospital_costs)


def restated_rows(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.restated_rows(_t(spark, folder).hospital_costs)


def restatement_impact(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.restatement_impact(_t(spark, folder).hospital_costs)


def hospital_yearly_change(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.hospital_yearly_change(_t(spark, folder).hospital_costs)


def cost_slice(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.cost_slice(_t(spark, folder).hospital_costs)


# Findings over per-state results -----------------------------------------------------------


def metric_correlation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return findings.metric_correlation(analyses.cost_vs_quality(t.hospital_costs, t.hospital_quality))


def state_metric_correlations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return findings.state_metric_correlations(t.hospital_costs, t.community_vulnerability, t.hospital_quality)


def case_mix_adjusted_cost(spark: SparkSession, folder: str) -> DataFrame:
    return findings.case_mix_adjusted_cost(_t(spark, folder).hospital_costs)


def extreme_spread(spark: SparkSession, folder: str) -> DataFrame:
    return findings.extreme_spread(analyses.state_cost_ranking(_t(spark, folder).hospital_costs))


def pairwise_gap(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return findings.pairwise_gap(
        analyses.state_scorecard(t.hospital_costs, t.community_vulnerability, t.hospital_quality)
    )


def top_k_share(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return findings.top_k_share(analyses.cost_vs_vulnerability(t.hospital_costs, t.community_vulnerability))


def premium_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return findings.premium_prevalence(_t(spark, folder).hospital_costs)


def peer_value_rank(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return findings.peer_value_rank(
        analyses.peer_comparison(t.hospital_costs, t.community_vulnerability, t.hospital_quality)
    )


# Other region keys -------------------------------------------------------------------------


def division_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return regions.division_scorecard(t.hospital_costs, t.community_vulnerability, t.hospital_quality, t.state_codes)


def county_vulnerability_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return regions.county_vulnerability_rollup(_t(spark, folder).community_vulnerability)


def vulnerability_band_costs(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return regions.vulnerability_band_costs(t.hospital_costs, t.community_vulnerability)


def quality_band_costs(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return regions.quality_band_costs(t.hospital_costs, t.hospital_quality)


# Trends across releases ----------------------------------------------------------------------


def state_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.state_rating_trend(_t(spark, folder).hospital_quality)


def condition_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.condition_cost_trend(_t(spark, folder).hospital_costs)


# Distribution statistics ---------------------------------------------------------------------


def weighted_median_payment(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.weighted_median_payment(_t(spark, folder).hospital_costs)


def approx_payment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.approx_payment_quantiles(_t(spark, folder).hospital_costs)


def approx_hospital_count(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.approx_hospital_count(_t(spark, folder).hospital_costs)


# Result files --------------------------------------------------------------------------------


def state_cost_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the state cost ranking as a headed CSV file; return the file read back as text."""
    target = new_work_dir(spark, "state_cost_export")
    return exports.state_cost_export(spark, _t(spark, folder).hospital_costs, target)


def full_study_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three inputs, run the eleven analyses, write each result; list the files."""
    t = _t(spark, folder)
    target = new_work_dir(spark, "full_study_run")
    return exports.full_study_run(spark, t.hospital_costs, t.community_vulnerability, t.hospital_quality, target)


# Models --------------------------------------------------------------------------------------


def cost_regression(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.cost_regression(t.hospital_costs, t.community_vulnerability, t.hospital_quality)


def nearest_peer_states(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.nearest_peer_states(t.hospital_costs, t.community_vulnerability, t.hospital_quality)


def state_peer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.state_peer_clusters(t.hospital_costs, t.community_vulnerability, t.hospital_quality)


def payment_prediction(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.payment_prediction(t.hospital_costs, t.drg_codes)


# Streams -------------------------------------------------------------------------------------
# Each run processes what has arrived in the input (here the whole table) and stops; the
# curated results live in a fresh folder under the shared checkpoint folder.


def cost_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    curated, _ = cost_streams.run_cost_upsert(spark, t.path("hospital_costs"), new_work_dir(spark, "cost_stream_upsert"))
    return curated.read()


def streaming_state_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    work = new_work_dir(spark, "streaming_state_cost_rollup")
    _, rollup = cost_streams.run_cost_upsert(spark, t.path("hospital_costs"), work, with_rollup=True)
    return cost_streams.state_rollup_view(rollup.read())


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    log = cost_streams.run_arrival_log(spark, t.path("hospital_costs"), new_work_dir(spark, "late_arrival_report"))
    return cost_streams.late_arrival_report(spark.read.parquet(log))


def daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    store = cost_streams.run_daily_arrivals(spark, t.path("hospital_costs"), new_work_dir(spark, "daily_arrivals"))
    return cost_streams.daily_arrivals_view(store.read())


def quality_release_merge(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return rating_streams.quality_release_merge(spark, t.hospital_quality, new_work_dir(spark, "quality_release_merge"))


def rating_change_events(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    path = rating_streams.run_rating_changes(spark, t.path("hospital_quality"), new_work_dir(spark, "rating_change_events"))
    return rating_streams.rating_change_events(spark, path)


# Comparisons -------------------------------------------------------------------------------


def county_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return regions.county_cost_rollup(t.hospital_costs, t.zip_counties, t.community_vulnerability)


def cheaper_equal_care(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return comparisons.cheaper_equal_care(t.hospital_costs, t.hospital_quality)


def payment_variance_sources(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.payment_variance_sources(_t(spark, folder).hospital_costs)


def study_release_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return comparisons.study_release_changes(
        spark, t.hospital_costs, t.community_vulnerability, t.hospital_quality, new_work_dir(spark, "study_release_changes")
    )
