"""Cheaper care of equal rating, variance sources, county costs and changes between releases."""

from __future__ import annotations

import datetime
from decimal import Decimal as D

import pytest
from conftest import assert_same_rows, duck_rows

from carescope.plans import analyses as a
from carescope.plans import comparisons as c
from carescope.plans import regions as r
from carescope.session import new_work_dir

COSTS = ("rndrng_prvdr_ccn string, rndrng_prvdr_state_abrvtn string, drg_cd string, tot_dschrgs bigint, "
         "avg_tot_pymt_amt decimal(12,2), rndrng_prvdr_zip5 string, data_year int, source_file string, received_at timestamp")


def _costs(spark, rows):
    at = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(h, s, code, n, p and D(p), z, 2023, "f", at) for h, s, code, n, p, z in rows], COSTS)


def test_cheaper_equal_care(tables, duck):
    assert_same_rows(c.cheaper_equal_care(tables.hospital_costs, tables.hospital_quality), duck, c.CHEAPER_EQUAL_CARE_SQL)


def test_cheapest_offer_ties_to_the_better_then_the_smaller_hospital(spark):
    costs = _costs(spark, [("1", "AK", "001", 2, "90.00", ""), ("2", "AK", "001", None, "50.00", ""), ("3", "AK", "001", 1, "50.00", ""),
                           ("4", "AK", "001", 1, "50.00", ""), ("5", "AK", "001", 1, "10.00", ""), ("6", "AK", "001", 1, None, ""),
                           ("7", "VT", "001", 1, "70.00", ""), ("8", "AK", "001", 1, "99.00", "")])
    day = datetime.datetime(2024, 1, 1)
    stars = {"1": "3", "2": "3", "3": "4", "4": "4 ", "5": "1", "6": "5", "7": "5", "8": "Not Available"}
    quality = spark.createDataFrame([(h, day, "AK", s) for h, s in stars.items()] * 2,
                                    "facility_id string, release_date timestamp, state string, hospital_overall_rating string")
    got = [tuple(x) for x in c.cheaper_equal_care(costs, quality).collect()]
    assert got == [("1", "001", "AK", D("90.00"), 3, "3", D("50.00"), 4, D("40.00"), D("80.00"))]


def test_payment_variance_sources(tables, duck):
    got = {x.source: x for x in c.payment_variance_sources(tables.hospital_costs).collect()}
    want = duck_rows(duck, c.PAYMENT_VARIANCE_SOURCES_SQL)
    assert len(got) == len(want) == 4
    for source, variance, share in want:
        assert got[source].variance == pytest.approx(variance) and got[source].share_pct == pytest.approx(share)


def test_variance_of_one_group_and_of_equal_payments(spark):
    rows = [("1", "AK", "001", 1, "10.00", ""), ("2", "AK", "001", 3, "14.00", ""), ("3", "AK", "001", 0, "99.00", "")]
    got = {x.source: (x.variance, x.share_pct) for x in c.payment_variance_sources(_costs(spark, rows)).collect()}
    assert got == {"condition": (0.0, 0.0), "state": (0.0, 0.0), "hospital": (3.0, 100.0), "total": (3.0, 100.0)}
    flat = [(str(i), s, code, i + 1, "100.10", "") for i, (s, code) in enumerate([("AK", "001"), ("VT", "001"), ("AK", "002")])]
    assert {(x.variance, x.share_pct) for x in c.payment_variance_sources(_costs(spark, flat)).collect()} == {(0.0, None)}


def test_county_cost_rollup(tables, duck):
    df = r.county_cost_rollup(tables.hospital_costs, tables.zip_counties, tables.community_vulnerability)
    assert_same_rows(df, duck, r.COUNTY_COST_ROLLUP_SQL)


def test_postal_code_counts_for_its_largest_county_in_the_state(spark, tables):
    zips = spark.createDataFrame([("00001", "AK", 2020, D("0.5")), ("00001", "AK", 2010, D("0.5")), ("00001", "VT", 50001, D("0.9")),
                                  ("00001", "AK", 2010, D("0.5"))], "zip5 string, state_abbr string, stcnty bigint, addr_share decimal(5,4)")
    costs = _costs(spark, [("1", "AK", "001", 2, "10.00", "00001"), ("1", "AK", "002", 2, None, "00001"), ("2", "PR", "001", 1, "7.00", "00001")])
    got = {tuple(x)[:5] for x in r.county_cost_rollup(costs, zips, tables.community_vulnerability.limit(0)).collect()}
    assert got == {("AK", 2010, 4, 1, D("5.00")), ("PR", None, 1, 1, D("7.00"))}


def test_study_release_changes(spark, tables):
    known = datetime.datetime(2024, 7, 1, tzinfo=datetime.timezone.utc)
    t = tables
    got = c.study_release_changes(spark, t.hospital_costs, t.community_vulnerability, t.hospital_quality, new_work_dir(spark, "changes"), known)
    found = {(x.state, x.figure): (x.before, x.after) for x in got.where("result = 'volume_efficiency'").collect()}
    before = {x.state: x for x in a.volume_efficiency(t.hospital_costs.where("received_at <= timestamp'2024-07-01 00:00:00Z'")).collect()}
    after = {x.state: x for x in a.volume_efficiency(t.hospital_costs).collect()}
    want = {}
    for state in before.keys() | after.keys():
        for name in a.volume_efficiency(t.hospital_costs).columns[1:]:
            pair = tuple(None if state not in side or side[state][name] is None else str(side[state][name]) for side in (before, after))
            if pair[0] != pair[1]:
                want[state, name] = pair
    assert found == want and want


def test_nothing_changes_after_the_last_release(spark, tables):
    t = tables
    later = datetime.datetime(2030, 1, 1, tzinfo=datetime.timezone.utc)
    got = c.study_release_changes(spark, t.hospital_costs, t.community_vulnerability, t.hospital_quality, new_work_dir(spark, "changes"), later)
    assert got.isEmpty()
