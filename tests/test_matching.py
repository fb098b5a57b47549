"""Matched rural premium against hand-worked answers and a brute-force matching.  All small rows are made up."""

from __future__ import annotations

import datetime
from collections import defaultdict
from decimal import Decimal as D

import numpy as np

from carescope.plans.matching import hospital_profiles, matched_rural_premium

COSTS = ("rndrng_prvdr_ccn string, rndrng_prvdr_state_abrvtn string, rndrng_prvdr_ruca decimal(4,1), drg_cd string, tot_dschrgs bigint, "
         "avg_tot_pymt_amt decimal(12,2), data_year int, source_file string, received_at timestamp")


def make(spark, rows):
    at = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(h, s, r and D(r), code, n, p and D(p), 2023, "f", at) for h, s, r, code, n, p in rows], COSTS)


def test_hand_worked_premium(spark, tmp_path):
    costs = make(spark, [
        ("1", "AK", "1.0", "001", 10, "100.00"), ("2", "AK", "9.0", "001", 30, "140.00"),  # nationally 001 costs 130
        ("2", "AK", "99.0", "002", 10, "300.00"), ("3", "AK", "5.0", "002", 10, "100.00"),  # suburban, but 002 costs 200
        ("4", "VT", "9.0", "003", 5, "70.00"), ("5", "ME", "2.0", "003", 5, "90.00"),  # no partner in their state
        ("6", "AK", "10.0", "003", 5, None), ("7", "AK", None, "003", 5, "80.00"), ("8", "AK", "8.0", "003", 0, "80.00"),
    ])
    # Rural: (30 * 140 + 10 * 300) / 40.  Urban: (30 * 130 + 10 * 200) / 40 * 100 / 130 = 113.4615.
    got = [tuple(r) for r in matched_rural_premium(costs, f"{tmp_path}/a").collect()]
    assert got == [("AK", 1, D("180.00"), D("113.46"), D("58.6"))]
    assert matched_rural_premium(costs.where("rndrng_prvdr_ruca > 6"), f"{tmp_path}/b").count() == 0
    assert matched_rural_premium(costs.limit(0), f"{tmp_path}/c").count() == 0


def test_ties_go_to_the_smaller_id(spark, tmp_path):
    same = [(h, "AK", r, "001", 10, "100.00") for h, r in (("3", "1.0"), ("2", "1.0"), ("4", "2.0"), ("9", "7.0"))]
    matched_rural_premium(make(spark, same), f"{tmp_path}/a").collect()
    assert [(r.ccn, r.match_ccn) for r in spark.read.parquet(f"{tmp_path}/a/pairs").collect()] == [("9", "2")]


def test_matches_are_the_nearest(spark, tables, tmp_path):
    got = {r.state: r for r in matched_rural_premium(tables.hospital_costs, f"{tmp_path}/a").collect()}
    hospitals = hospital_profiles(tables.hospital_costs).collect()
    raw = np.array([[np.log(h.patients), h.conditions, np.log(h.expected)] for h in hospitals])
    x = np.column_stack([np.ones(len(raw)), (raw - raw.mean(axis=0)) / raw.std(axis=0)])
    y, w = np.array([h.rural for h in hospitals], float), np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        ridge = np.diag([0, 1, 1, 1])
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    scores, urban, want = x @ w, defaultdict(list), defaultdict(list)
    for h, s in zip(hospitals, scores):
        if not h.rural:
            urban[h.state].append((s, h))
    pairs = {r.ccn: r for r in spark.read.parquet(f"{tmp_path}/a/pairs").collect()}
    for h, s in zip(hospitals, scores):
        if h.rural and urban[h.state]:
            gap, match = min(((abs(s - t), u) for t, u in urban[h.state]), key=lambda g: (g[0], g[1].ccn))
            assert abs(pairs[h.ccn].score - s) < 1e-6 and abs(abs(pairs[h.ccn].match_score - s) - gap) < 1e-6
            want[h.state].append((h.patients, h.expected * float(match.paid) / match.patients / match.expected))
    assert len(pairs) == sum(map(len, want.values())) > 0 and got.keys() == want.keys()
    for state, rows in want.items():
        assert abs(float(got[state].urban_cost) - sum(n * v for n, v in rows) / sum(n for n, _ in rows)) < 0.006
