"""Per-condition, per-hospital, per-release and history breakdowns against their DuckDB statements."""

from __future__ import annotations

from conftest import assert_same_rows

from carescope.plans import breakdowns as b


def test_state_condition_ranking(tables, duck):
    assert_same_rows(b.state_condition_ranking(tables.hospital_costs), duck, b.STATE_CONDITION_RANKING_SQL)


def test_condition_spread(tables, duck):
    assert_same_rows(b.condition_spread(tables.hospital_costs), duck, b.CONDITION_SPREAD_SQL)


def test_rural_premium_by_condition(tables, duck):
    assert_same_rows(b.rural_premium_by_condition(tables.hospital_costs), duck, b.RURAL_PREMIUM_BY_CONDITION_SQL)


def test_area_cost_by_state(tables, duck):
    assert_same_rows(b.area_cost_by_state(tables.hospital_costs), duck, b.AREA_COST_BY_STATE_SQL)


def test_state_vs_national_gap(tables, duck):
    assert_same_rows(b.state_vs_national_gap(tables.hospital_costs), duck, b.STATE_VS_NATIONAL_GAP_SQL)


def test_payment_outliers(tables, duck):
    assert_same_rows(b.payment_outliers(tables.hospital_costs), duck, b.PAYMENT_OUTLIERS_SQL)


def test_condition_prevalence_by_code(tables, duck):
    df = b.condition_prevalence_by_code(tables.hospital_costs, tables.drg_codes)
    assert_same_rows(df, duck, b.CONDITION_PREVALENCE_BY_CODE_SQL)


def test_condition_prevalence_by_code_aggregates_each_row_twice(tables):
    # once to find the current rows and once to count them, each before and after a shuffle
    df = b.condition_prevalence_by_code(tables.hospital_costs, tables.drg_codes)
    assert df._jdf.queryExecution().executedPlan().toString().count("Aggregate(") == 4


def test_body_system_costs(tables, duck):
    assert_same_rows(b.body_system_costs(tables.hospital_costs, tables.drg_codes), duck, b.BODY_SYSTEM_COSTS_SQL)


def test_charge_to_payment_by_state(tables, duck):
    assert_same_rows(b.charge_to_payment_by_state(tables.hospital_costs), duck, b.CHARGE_TO_PAYMENT_BY_STATE_SQL)


def test_program_share_by_state(tables, duck):
    assert_same_rows(b.program_share_by_state(tables.hospital_costs), duck, b.PROGRAM_SHARE_BY_STATE_SQL)


def test_yearly_state_cost_trend(tables, duck):
    assert_same_rows(b.yearly_state_cost_trend(tables.hospital_costs), duck, b.YEARLY_STATE_COST_TREND_SQL)


def test_regional_cost_rollup(tables, duck):
    df = b.regional_cost_rollup(tables.hospital_costs, tables.state_codes)
    assert_same_rows(df, duck, b.REGIONAL_COST_ROLLUP_SQL)


def test_hospital_volume_top_k(tables, duck):
    assert_same_rows(b.hospital_volume_top_k(tables.hospital_costs), duck, b.HOSPITAL_VOLUME_TOP_K_SQL)


def test_hospital_payment_rank_in_state(tables, duck):
    df = b.hospital_payment_rank_in_state(tables.hospital_costs)
    assert_same_rows(df, duck, b.HOSPITAL_PAYMENT_RANK_IN_STATE_SQL)


def test_area_mix_by_state(tables, duck):
    assert_same_rows(b.area_mix_by_state(tables.hospital_costs), duck, b.AREA_MIX_BY_STATE_SQL)


def test_hospital_cost_quality(tables, duck):
    df = b.hospital_cost_quality(tables.hospital_costs, tables.hospital_quality)
    assert_same_rows(df, duck, b.HOSPITAL_COST_QUALITY_SQL)


def test_facility_link(tables, duck):
    assert_same_rows(b.facility_link(tables.hospital_costs, tables.hospital_quality), duck, b.FACILITY_LINK_SQL)


def test_rating_distribution(tables, duck):
    assert_same_rows(b.rating_distribution(tables.hospital_quality), duck, b.RATING_DISTRIBUTION_SQL)


def test_rating_gap_reasons(tables, duck):
    assert_same_rows(b.rating_gap_reasons(tables.hospital_quality), duck, b.RATING_GAP_REASONS_SQL)


def test_condition_name_variants(tables, duck):
    assert_same_rows(b.condition_name_variants(tables.hospital_costs), duck, b.CONDITION_NAME_VARIANTS_SQL)


def test_restated_rows(tables, duck):
    assert_same_rows(b.restated_rows(tables.hospital_costs), duck, b.RESTATED_ROWS_SQL)


def test_restatement_impact(tables, duck):
    assert_same_rows(b.restatement_impact(tables.hospital_costs), duck, b.RESTATEMENT_IMPACT_SQL)


def test_hospital_yearly_change(tables, duck):
    assert_same_rows(b.hospital_yearly_change(tables.hospital_costs), duck, b.HOSPITAL_YEARLY_CHANGE_SQL)


def test_cost_slice(tables, duck):
    assert_same_rows(b.cost_slice(tables.hospital_costs), duck, b.COST_SLICE_SQL)
