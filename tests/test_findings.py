"""Findings over per-state results and rollups to other region keys."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from conftest import assert_same_rows
from pyspark.sql import Row

from carescope.plans import analyses as a
from carescope.plans import findings as f
from carescope.plans import regions as r


def test_metric_correlation(tables, duck):
    per_state = a.cost_vs_quality(tables.hospital_costs, tables.hospital_quality)
    assert_same_rows(f.metric_correlation(per_state), duck, f.METRIC_CORRELATION_SQL)


def test_metric_correlation_undefined_cases(spark):
    one = spark.createDataFrame([Row(state="A", x=1.0, y=2.0)])
    flat = spark.createDataFrame([Row(state="A", x=1.0, y=2.0), Row(state="B", x=1.0, y=3.0),
                                  Row(state="C", x=None, y=4.0)])
    assert f.metric_correlation(one, "x", "y").collect() == [Row(n=1, r=None, r2=None)]
    assert f.metric_correlation(flat, "x", "y").collect() == [Row(n=2, r=None, r2=None)]
    line = spark.createDataFrame([Row(state=s, x=float(i), y=2.0 * i + 1) for i, s in enumerate("ABCD")])
    got = f.metric_correlation(line, "x", "y").collect()[0]
    assert got.n == 4 and abs(got.r - 1.0) < 1e-12 and abs(got.r2 - 1.0) < 1e-12


def test_extreme_spread(tables, duck):
    per_state = a.state_cost_ranking(tables.hospital_costs)
    assert_same_rows(f.extreme_spread(per_state), duck, f.EXTREME_SPREAD_SQL)


def test_extreme_spread_ties_and_empty(spark):
    from decimal import Decimal as D

    rows = spark.createDataFrame(
        [("VT", D("5.00")), ("AK", D("5.00")), ("CA", D("1.00")), ("AL", D("1.00")), ("NV", None)],
        "state string, avg_payment decimal(20,2)",
    )
    got = f.extreme_spread(rows).collect()
    assert [tuple(x) for x in got] == [("AL", D("1.00"), "AK", D("5.00"), D("400.0"))]
    assert f.extreme_spread(rows.where("avg_payment IS NULL")).count() == 0


def test_pairwise_gap(tables, duck):
    per_state = a.state_scorecard(tables.hospital_costs, tables.community_vulnerability, tables.hospital_quality)
    df = f.pairwise_gap(per_state)
    assert_same_rows(df, duck, f.PAIRWISE_GAP_SQL)
    assert df.count() == len(f.PAIRWISE_METRICS)


def test_pairwise_gap_absent_state(tables):
    per_state = a.state_scorecard(tables.hospital_costs, tables.community_vulnerability, tables.hospital_quality)
    rows = f.pairwise_gap(per_state, subject="AK", baseline="ZZ").collect()
    assert len(rows) == len(f.PAIRWISE_METRICS)
    assert all(x.baseline_value is None and x.gap_pct is None for x in rows)


def test_top_k_share(tables, duck):
    per_state = a.cost_vs_vulnerability(tables.hospital_costs, tables.community_vulnerability)
    assert_same_rows(f.top_k_share(per_state), duck, f.TOP_K_SHARE_SQL)


def test_premium_prevalence(tables, duck):
    assert_same_rows(f.premium_prevalence(tables.hospital_costs), duck, f.PREMIUM_PREVALENCE_SQL)


def test_peer_value_rank(tables, duck):
    peers = a.peer_comparison(tables.hospital_costs, tables.community_vulnerability, tables.hospital_quality,
                              lo=20_000, hi=80_000)
    assert_same_rows(f.peer_value_rank(peers), duck, f.peer_value_rank_sql(20_000, 80_000))


def test_division_scorecard(tables, duck):
    df = r.division_scorecard(tables.hospital_costs, tables.community_vulnerability, tables.hospital_quality,
                              tables.state_codes)
    assert_same_rows(df, duck, r.DIVISION_SCORECARD_SQL)


def test_county_vulnerability_rollup(tables, duck):
    assert_same_rows(r.county_vulnerability_rollup(tables.community_vulnerability), duck,
                     r.COUNTY_VULNERABILITY_ROLLUP_SQL)


def test_vulnerability_band_costs(tables, duck):
    df = r.vulnerability_band_costs(tables.hospital_costs, tables.community_vulnerability)
    assert_same_rows(df, duck, r.VULNERABILITY_BAND_COSTS_SQL)


def test_quality_band_costs(tables, duck):
    assert_same_rows(r.quality_band_costs(tables.hospital_costs, tables.hospital_quality), duck,
                     r.QUALITY_BAND_COSTS_SQL)


COST_ROW = ("rndrng_prvdr_ccn string, rndrng_prvdr_state_abrvtn string, drg_cd string, drg_desc string, tot_dschrgs bigint, "
            "avg_tot_pymt_amt decimal(12,2), data_year int, source_file string, received_at timestamp")


def _costs(spark, rows):
    at = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(h, s, c, t, n, p and Decimal(p), 2023, f"f{v}", at + datetime.timedelta(days=v)) for h, s, c, t, n, p, v in rows], COST_ROW)


def test_costly_mix_is_not_a_costly_state(spark):
    # AK treats only the dear condition, VT only the cheap one, CA both (one payment is missing).
    rows = [("1", "AK", "001", "DEAR", 10, "95.00", 0), ("2", "VT", "002", "CHEAP", 10, "10.00", 0),
            ("3", "CA", "001", "DEAR", 10, "105.00", 0), ("4", "CA", "002", "CHEAP", 10, None, 0)]
    got = {r.state: (r.total_patients, str(r.avg_payment), str(r.expected_payment), str(r.adjusted_gap_pct))
           for r in f.case_mix_adjusted_cost(_costs(spark, rows)).collect()}
    assert got == {"AK": (10, "95.00", "100.00", "-5.0"), "VT": (10, "10.00", "5.00", "100.0"), "CA": (20, "52.50", "52.50", "0.0")}


def test_restated_condition_text(spark):
    # Hospital 1 is restated out of the condition, hospital 2 into it.
    rows = [("1", "AK", "001", "X", 5, "10.00", 0), ("1", "AK", "001", "Y", 5, "20.00", 1),
            ("2", "AK", "001", "Y", 7, "30.00", 0), ("2", "AK", "001", "X", 7, "40.00", 1)]
    got = [(r.rndrng_prvdr_ccn, r.tot_dschrgs) for r in a.cost_rows(_costs(spark, rows), ["rndrng_prvdr_ccn"], condition="X").collect()]
    assert got == [("2", 7)]


def test_state_metric_correlations(spark, tables):
    got = {(r.metric_x, r.metric_y): r for r in
           f.state_metric_correlations(tables.hospital_costs, tables.community_vulnerability, tables.hospital_quality).collect()}
    assert len(got) == 6
    want = f.metric_correlation(a.cost_vs_quality(tables.hospital_costs, tables.hospital_quality)).first()
    pair = got["avg_payment", "avg_quality_rating"]
    assert pair.n == want.n and pair.r == pytest.approx(want.r) and pair.r2 == pytest.approx(want.r2)
