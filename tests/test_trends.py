"""Trends across rating releases and service years."""

from __future__ import annotations

import datetime
from decimal import Decimal as D

from conftest import assert_same_rows

from carescope.plans import trends as t


def test_state_rating_trend(tables, duck):
    assert_same_rows(t.state_rating_trend(tables.hospital_quality), duck, t.STATE_RATING_TREND_SQL)


def test_condition_cost_trend(tables, duck):
    assert_same_rows(t.condition_cost_trend(tables.hospital_costs), duck, t.CONDITION_COST_TREND_SQL)


def test_condition_cost_trend_aggregates_each_row_twice(tables):
    # once to find the current rows and once to sum them up, each before and after a shuffle
    plan = t.condition_cost_trend(tables.hospital_costs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Aggregate(") == 4


def test_rating_trend_counts_copies_once(spark):
    r1, r2 = datetime.datetime(2024, 1, 31), datetime.datetime(2024, 7, 31)
    rows = [("F1", r1, " ak", "4"), ("F1", r1, " ak", "4"), ("F2", r1, "AK", "Not Available"),
            ("F1", r2, "AK", "2"), ("F2", r2, "AK", "3 ")]
    df = spark.createDataFrame(rows, "facility_id string, release_date timestamp, state string, hospital_overall_rating string")
    got = [tuple(r) for r in t.state_rating_trend(df).orderBy("release_date").collect()]
    assert got == [("AK", r1, 2, 1, D("4.00"), None, None, None),
                   ("AK", r2, 2, 2, D("2.50"), r1, D("4.00"), D("-1.50"))]


def test_condition_cost_trend_skips_gap_years(spark):
    ts = datetime.datetime(2024, 5, 1)
    rows = [("H1", "001", 2021, 10, D("100.00"), "a", ts), ("H1", "001", 2023, 10, D("150.00"), "b", ts),
            ("H1", "001", 2024, 10, D("120.00"), "c", ts)]
    df = spark.createDataFrame(rows, "rndrng_prvdr_ccn string, drg_cd string, data_year int, tot_dschrgs bigint, "
                                     "avg_tot_pymt_amt decimal(12,2), source_file string, received_at timestamp")
    got = {r.data_year: r.change_pct for r in t.condition_cost_trend(df).collect()}
    assert got == {2021: None, 2023: None, 2024: D("-20.0")}
