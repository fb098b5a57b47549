"""Confidence intervals against hand-worked answers and a resampling in numpy.  All small rows are made up."""

from __future__ import annotations

import datetime
from decimal import Decimal as D

import numpy as np

from carescope.plans.analyses import volume_efficiency
from carescope.plans.uncertainty import state_cost_intervals

COSTS = ("rndrng_prvdr_ccn string, rndrng_prvdr_state_abrvtn string, drg_cd string, tot_dschrgs bigint, "
         "avg_tot_pymt_amt decimal(12,2), data_year int, source_file string, received_at timestamp")


def test_hand_worked_intervals(spark):
    rows = [("1", "AK", "001", 3, "100.00"), ("1", "AK", "002", 1, "200.10"), ("2", "VT", "001", 5, "100.00"), ("3", "VT", "001", 5, "200.00"),
            ("4", "ME", "001", None, "1.00"), *[(f"n{i}", "NV", "001", 10, f"{i}.00") for i in range(100, 300)]]
    at = datetime.datetime(2024, 1, 1)
    costs = spark.createDataFrame([(h, s, code, n, D(p), 2023, "f", at) for h, s, code, n, p in rows], COSTS)
    got = {r.state: tuple(r)[1:] for r in state_cost_intervals(costs).collect()}
    assert got["AK"] == (1, D("125.03"), D("125.03"), D("125.03"))  # one hospital: nothing to vary
    assert got["VT"] == (2, D("150.00"), D("100.00"), D("200.00"))  # each is absent from a quarter of the redraws
    assert got["ME"] == (1, None, None, None)
    times = np.random.default_rng(1).poisson(1, (20_000, 200))
    low, high = np.percentile(times @ np.arange(100, 300) / times.sum(axis=1), (2.5, 97.5))
    assert abs(float(got["NV"][2]) - low) < 1 and abs(float(got["NV"][3]) - high) < 1
    assert {r.state: tuple(r)[1:] for r in state_cost_intervals(costs.repartition(5)).collect()} == got


def test_means_are_those_of_the_ranking(tables):
    got = {(r.state, r.num_hospitals, r.avg_payment) for r in state_cost_intervals(tables.hospital_costs, redraws=50).collect()}
    assert got == {(r.state, r.num_hospitals, r.avg_payment) for r in volume_efficiency(tables.hospital_costs).collect()}
