"""Small tables with answers worked out by hand.  Hospitals, prices and names are made up for the tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from carescope.operators.current import current_cost_rows
from carescope.plans import analyses, breakdowns, findings, ingest
from carescope.schemas import SCHEMAS

TIME = datetime.datetime(2024, 6, 1)
COST = dict(rndrng_prvdr_ccn="020001", drg_cd="001", data_year=2023, rndrng_prvdr_state_abrvtn="AK", rndrng_prvdr_state_fips="02",
            rndrng_prvdr_ruca=Decimal("1.0"), tot_dschrgs=10, avg_tot_pymt_amt=Decimal("100.00"), source_file="a_release1", received_at=TIME)


@pytest.fixture
def costs(spark):
    """Builds cost rows from what differs from ``COST``."""
    schema = SCHEMAS["hospital_costs"]

    def build(*changes):
        rows = [tuple({**COST, **change}.get(name) for name in schema.fieldNames()) for change in changes]
        return spark.createDataFrame(rows, schema)

    return build


def test_ties_on_arrival_go_to_the_greater_file(costs):
    rows = costs({"tot_dschrgs": 1}, {"tot_dschrgs": 2, "source_file": "a_release2"}, {"tot_dschrgs": 1})
    assert [r.tot_dschrgs for r in current_cost_rows(rows, ["tot_dschrgs"]).collect()] == [2]


def test_missing_payments_weigh_and_halves_round_up(costs):
    rows = costs(
        {"avg_tot_pymt_amt": Decimal("0.05"), "tot_dschrgs": 1}, {"drg_cd": "002", "avg_tot_pymt_amt": None, "tot_dschrgs": 1},
        {"drg_cd": "003", "avg_tot_pymt_amt": Decimal("900.00"), "tot_dschrgs": None},
    )
    got = analyses.state_cost_rollup(rows).collect()
    assert [(r.total_patients, r.num_hospitals, r.avg_payment) for r in got] == [(2, 1, Decimal("0.03"))]


def test_rural_premium_needs_valid_area_codes(costs):
    pay = lambda state, code, ruca, amount: {"rndrng_prvdr_state_abrvtn": state, "drg_cd": code, "rndrng_prvdr_ruca": ruca and Decimal(ruca),
                                             "avg_tot_pymt_amt": Decimal(amount)}
    rows = costs(
        pay("AK", "001", "3.0", "100"), pay("AK", "002", "10.0", "150"), pay("AK", "003", "10.6", "9000"), pay("AK", "004", "99.0", "9000"),
        pay("AL", "005", "3.0", "100"), pay("AL", "006", "10.6", "150"), pay("AZ", "007", None, "100"),
    )
    premium = [(r.state, r.rural_cost, r.urban_cost, r.rural_premium_pct) for r in analyses.rural_premium(rows).collect()]
    assert premium == [("AK", Decimal(150), Decimal(100), Decimal(50))]
    assert [tuple(r) for r in findings.premium_prevalence(rows).collect()] == [(3, 1, Decimal(33))]


def test_reference_check_reports_the_first_failed_rule(spark, costs):
    codes = spark.createDataFrame([("001",)], "drg_cd string")
    states = spark.createDataFrame([("AK", 2), ("AL", 1)], "state_abbr string, state_fips int")
    bad_id, bad_fips, bad_state = {"rndrng_prvdr_ccn": "990001"}, {"rndrng_prvdr_state_fips": "2"}, {"rndrng_prvdr_state_abrvtn": "ak"}
    rows = costs(
        {}, {**bad_id}, {**bad_id, **bad_fips, "rndrng_prvdr_ccn": "990002"}, {**bad_fips, **bad_state, "rndrng_prvdr_ccn": "990003"},
        {**bad_fips, **bad_state, "rndrng_prvdr_ccn": "990004", "drg_cd": "1"},
    )
    got = {r.rndrng_prvdr_ccn: r.reason for r in ingest.cost_reference_check(rows, codes, states).collect()}
    assert got == {"990001": "id_prefix_mismatch", "990002": "fips_mismatch", "990003": "unknown_state", "990004": "unknown_condition"}


def test_cleaning_audit_counts_copies_and_restatements_apart(spark, costs, tables):
    restated = {"source_file": "a_release2", "received_at": TIME + datetime.timedelta(days=1), "tot_dschrgs": 0}
    rows = costs({}, {}, {}, restated, restated, {"drg_cd": "002", "avg_tot_pymt_amt": None, "rndrng_prvdr_ruca": Decimal(99)})
    audit = ingest.cleaning_audit(rows, tables.community_vulnerability, tables.hospital_quality)
    got = {r.rule: r.affected for r in audit.where("table_name = 'hospital_costs'").collect()}
    assert got == {"exact_repeat": 3, "superseded": 1, "missing_discharges": 0, "zero_discharges": 1, "missing_payment": 1, "invalid_ruca": 1}


def test_facilities_link_by_id_then_by_a_single_name_and_postal_code(spark, costs):
    hospital = lambda ccn, name, code: {"rndrng_prvdr_ccn": ccn, "rndrng_prvdr_org_name": name, "rndrng_prvdr_zip5": code}
    rows = costs(hospital("1", "North", "10000"), hospital("2", " South  Clinic", "20000"),
                 hospital("3", "Twin", "30000"), hospital("4", "TWIN ", "30000"))
    facilities = [("1", "Other", "99999"), ("A", "south clinic", "20000"), ("B", "Twin", "30000"), ("C", "South Clinic", "20001")]
    quality = spark.createDataFrame(
        [(i, name, code, "AK", "4\t", TIME) for i, name, code in facilities],
        "facility_id string, facility_name string, zip_code string, state string, hospital_overall_rating string, release_date timestamp")
    got = {r.facility_id: (r.ccn, r.match_type) for r in breakdowns.facility_link(rows, quality).collect()}
    assert got == {"1": ("1", "id"), "A": ("2", "name_zip"), "B": (None, "none"), "C": (None, "none")}


def test_subtotals_count_a_hospital_once(spark, costs):
    states = spark.createDataFrame([("AK", "West", "Pacific"), ("AL", "South", "East South")],
                                   "state_abbr string, census_region string, census_division string")
    rows = costs({}, {"drg_cd": "002", "avg_tot_pymt_amt": Decimal(400), "tot_dschrgs": 5},
                 {"rndrng_prvdr_ccn": "010001", "rndrng_prvdr_state_abrvtn": "AL", "avg_tot_pymt_amt": None})
    got = {(r.level, r.state): (r.total_patients, r.num_hospitals, r.avg_payment)
           for r in breakdowns.regional_cost_rollup(rows, states).collect() if r.level in ("state", "national")}
    assert got == {("state", "AK"): (15, 1, Decimal(200)), ("state", "AL"): (10, 1, None), ("national", None): (25, 2, Decimal(120))}
