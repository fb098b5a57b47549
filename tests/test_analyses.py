"""The eleven analyses and the state rollups against their DuckDB statements."""

from __future__ import annotations

from conftest import assert_same_rows

from carescope.plans import analyses as a


def test_state_cost_rollup(tables, duck):
    assert_same_rows(a.state_cost_rollup(tables.hospital_costs), duck, a.STATE_COST_ROLLUP_SQL)


def test_state_community_rollup(tables, duck):
    assert_same_rows(a.state_community_rollup(tables.community_vulnerability), duck, a.STATE_COMMUNITY_ROLLUP_SQL)


def test_state_quality_rollup(tables, duck):
    assert_same_rows(a.state_quality_rollup(tables.hospital_quality), duck, a.STATE_QUALITY_ROLLUP_SQL)


def test_condition_prevalence(tables, duck):
    assert_same_rows(a.condition_prevalence(tables.hospital_costs), duck, a.CONDITION_PREVALENCE_SQL)


def test_state_cost_ranking_is_ordered(tables, duck):
    assert_same_rows(a.state_cost_ranking(tables.hospital_costs), duck, a.STATE_COST_RANKING_SQL, ordered=True)


def test_area_cost_breakdown(tables, duck):
    assert_same_rows(a.area_cost_breakdown(tables.hospital_costs), duck, a.AREA_COST_BREAKDOWN_SQL, ordered=True)


def test_state_comparison(tables, duck):
    df = a.state_comparison(tables.hospital_costs, tables.community_vulnerability)
    assert_same_rows(df, duck, a.STATE_COMPARISON_SQL, ordered=True)


def test_state_scorecard(tables, duck):
    df = a.state_scorecard(tables.hospital_costs, tables.community_vulnerability, tables.hospital_quality)
    assert_same_rows(df, duck, a.STATE_SCORECARD_SQL, ordered=True)


def test_peer_comparison_default_band(tables, duck):
    df = a.peer_comparison(tables.hospital_costs, tables.community_vulnerability, tables.hospital_quality)
    assert_same_rows(df, duck, a.PEER_COMPARISON_SQL, allow_empty=True)


def test_peer_comparison_band_with_peers(tables, duck):
    df = a.peer_comparison(tables.hospital_costs, tables.community_vulnerability, tables.hospital_quality,
                           lo=20_000, hi=80_000)
    assert_same_rows(df, duck, a.peer_comparison_sql(20_000, 80_000), ordered=True)


def test_rural_premium(tables, duck):
    assert_same_rows(a.rural_premium(tables.hospital_costs), duck, a.RURAL_PREMIUM_SQL, ordered=True)


def test_cost_vs_vulnerability(tables, duck):
    df = a.cost_vs_vulnerability(tables.hospital_costs, tables.community_vulnerability)
    assert_same_rows(df, duck, a.COST_VS_VULNERABILITY_SQL, ordered=True)


def test_vulnerability_vs_quality(tables, duck):
    df = a.vulnerability_vs_quality(tables.community_vulnerability, tables.hospital_quality)
    assert_same_rows(df, duck, a.VULNERABILITY_VS_QUALITY_SQL, ordered=True)


def test_cost_vs_quality(tables, duck):
    df = a.cost_vs_quality(tables.hospital_costs, tables.hospital_quality)
    assert_same_rows(df, duck, a.COST_VS_QUALITY_SQL, ordered=True)


def test_volume_efficiency(tables, duck):
    assert_same_rows(a.volume_efficiency(tables.hospital_costs), duck, a.VOLUME_EFFICIENCY_SQL, ordered=True)
