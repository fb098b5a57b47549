"""Payment distribution statistics: exact weighted median, approximate quantiles and counts."""

from __future__ import annotations

import math
from decimal import Decimal as D

from conftest import assert_same_rows

from carescope.operators.quantiles import weighted_lower_median
from carescope.plans import statistics as st


def test_weighted_median_matches_sql(tables, duck):
    assert_same_rows(st.weighted_median_payment(tables.hospital_costs), duck, st.WEIGHTED_MEDIAN_PAYMENT_SQL)


def _brute_median(pairs):
    pairs = [(v, w) for v, w in pairs if v is not None and w is not None and w > 0]
    total = sum(w for _, w in pairs)
    run = 0
    for v, w in sorted(pairs):
        run += w
        if 2 * run >= total:
            return total, v
    return None


def test_weighted_median_odd_groups(spark):
    # One hot group holding most rows, negative and huge values, ties, zero and NULL weights.
    hot = [("H", v % 97 - 40, 1 + v % 5) for v in range(3000)]
    odd = [("N", -5, 3), ("N", -5, 1), ("N", 7, 4), ("Z", 1, 0), ("Z", 2, None), ("Z", 3, 2),
           ("B", 4_000_000_000_00, 1), ("B", -4_000_000_000_00, 1), ("B", 0, 1), ("E", 10, 2), ("E", 20, 2)]
    rows = spark.createDataFrame(hot + odd, "g string, v bigint, w bigint")
    got = {r.g: (r.total_weight, r.median) for r in weighted_lower_median(rows, ["g"], "v", "w").collect()}
    for g in {g for g, _, _ in hot + odd}:
        want = _brute_median([(v, w) for gg, v, w in hot + odd if gg == g])
        assert got[g] == want, g
    assert got["E"] == (4, 10)


def test_approx_quantiles_rank_error(tables, duck):
    df = st.approx_payment_quantiles(tables.hospital_costs)
    got = {r.state: r for r in df.collect()}
    sql = f"""
    WITH {st.q.current_costs(2023)}
    SELECT rndrng_prvdr_state_abrvtn, avg_tot_pymt_amt FROM cur
    WHERE drg_desc = {st.q.quote(st.DEFAULT_CONDITION)}
    """
    values: dict[str, list] = {}
    for state, pay in duck.execute(sql).fetchall():
        values.setdefault(state, [])
        if pay is not None:
            values[state].append(pay)
    assert set(got) == set(values)
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[state]
        assert row.n == n
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            if n == 0:
                assert value is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks, (state, q, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (state, q)


def test_approx_hospital_count_within_five_percent(tables, duck):
    got = {(r.state, r.data_year): r.num_hospitals for r in st.approx_hospital_count(tables.hospital_costs).collect()}
    want = dict(
        ((s, y), n) for s, y, n in duck.execute(
            "SELECT rndrng_prvdr_state_abrvtn, data_year, COUNT(DISTINCT rndrng_prvdr_ccn) "
            "FROM hospital_costs GROUP BY 1, 2").fetchall()
    )
    assert set(got) == set(want)
    for key, exact in want.items():
        assert abs(got[key] - exact) <= 0.05 * exact, (key, got[key], exact)


def test_weighted_median_decimal_scale(spark):
    rows = spark.createDataFrame(
        [("CA", D("10.10"), 1), ("CA", D("10.20"), 1), ("CA", D("99.00"), 1)],
        "rndrng_prvdr_state_abrvtn string, avg_tot_pymt_amt decimal(12,2), tot_dschrgs bigint",
    )
    cents = (rows.avg_tot_pymt_amt * 100).cast("bigint")
    got = weighted_lower_median(rows, ["rndrng_prvdr_state_abrvtn"], cents, "tot_dschrgs").collect()
    assert [(r.total_weight, r.median) for r in got] == [(3, 1020)]
