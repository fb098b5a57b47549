"""Findings drawn from per-state results: correlation, spread, pairwise gaps, top-k and shares.

Each function takes a per-state result (one row per state, so at most a few dozen rows) and a
metric name, and aggregates it.  The defaults reproduce the study's findings from the analyses in
:mod:`carescope.plans.analyses`.  Unpartitioned windows and ``orderBy().limit(k)`` here only ever
see those per-state rows, never raw input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import decimal, gap_pct, ratio, share_pct, weighted_mean, weighted_sum
from ..operators.current import current_cost_rows
from . import analyses as a
from . import sqltext as q

STATE = "rndrng_prvdr_state_abrvtn"


def metric_correlation(per_state: DataFrame, x: str = "avg_payment", y: str = "avg_quality_rating") -> DataFrame:
    """``n, r, r2``: Pearson correlation of two columns over the rows where both are non-NULL.

    ``r`` and ``r2`` are NULL for fewer than two rows or when either column is constant.
    """
    both = per_state.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    stats = both.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    # The quotient is only evaluated where it is defined (CASE WHEN short-circuits).
    defined = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    r = F.when(defined, F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
    return stats.select(F.col("n"), r.alias("r"), (r * r).alias("r2"))


METRIC_CORRELATION_SQL = f"""
WITH {a._COST_ALL_SQL}, {a._QUAL_SQL},
j AS (SELECT CAST(avg_payment AS DOUBLE) x, CAST(avg_quality_rating AS DOUBLE) y
      FROM cost c JOIN qual r ON c.state = r.state
      WHERE avg_payment IS NOT NULL AND avg_quality_rating IS NOT NULL),
s AS (SELECT COUNT(*) n, corr(x, y) r, var_pop(x) vx, var_pop(y) vy FROM j)
SELECT CAST(n AS BIGINT) n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r END r,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r * r END r2
FROM s
"""


def extreme_spread(per_state: DataFrame, metric: str = "avg_payment", key: str = "state") -> DataFrame:
    """Lowest and highest ``key`` on ``metric`` (ties to the first key) and the relative gap.

    The lowest is the least ``(metric, key)`` pair and the highest the least ``(-metric, key)``
    pair, both plain aggregates.  No row when no key has a value.
    """
    rows = per_state.where(F.col(metric).isNotNull())
    picked = rows.agg(
        F.min(F.struct(F.col(metric).alias("v"), F.col(key).alias("k"))).alias("lo"),
        F.min(F.struct((-F.col(metric)).alias("v"), F.col(key).alias("k"))).alias("hi"),
    ).where(F.col("lo").isNotNull())
    lo_v, hi_v = F.col("lo.v"), -F.col("hi.v")
    return picked.select(
        F.col("lo.k").alias("min_state"),
        decimal(lo_v, 20, 2).alias("min_value"),
        F.col("hi.k").alias("max_state"),
        decimal(hi_v, 20, 2).alias("max_value"),
        decimal(gap_pct(hi_v, lo_v, 1), 20, 1).alias("spread_pct"),
    )


EXTREME_SPREAD_SQL = f"""
WITH {q.current_costs(2023)},
r AS (SELECT rndrng_prvdr_state_abrvtn AS state, {q.cost_measures()}
      FROM cur WHERE drg_desc = {q.quote(a.DEFAULT_CONDITION)} GROUP BY 1),
v AS (SELECT * FROM r WHERE avg_payment IS NOT NULL),
lo AS (SELECT state min_state, avg_payment min_value FROM v ORDER BY avg_payment ASC, state ASC LIMIT 1),
hi AS (SELECT state max_state, avg_payment max_value FROM v ORDER BY avg_payment DESC, state ASC LIMIT 1)
SELECT min_state, min_value, max_state, max_value,
       CAST({q.ratio('(max_value - min_value) * 100', 'min_value', 1)} AS DECIMAL(20,1)) AS spread_pct
FROM lo, hi
"""

# The scorecard metrics compared between two states, in report order.
PAIRWISE_METRICS = (
    "avg_payment", "total_population", "avg_vulnerability", "pct_poverty", "pct_uninsured",
    "pct_unemployed", "pct_elderly", "pct_youth", "pct_disabled", "avg_quality_rating",
    "total_patients", "num_hospitals", "num_rated_hospitals",
)


def pairwise_gap(per_state: DataFrame, subject: str = "AK", baseline: str = "VT",
                 metrics: Sequence[str] = PAIRWISE_METRICS, key: str = "state") -> DataFrame:
    """One row per metric: subject and baseline values, their difference and the gap in percent.

    One global aggregate puts both states' values side by side (NULL for an absent state), so
    every metric has a row.  Differences and gaps are computed exactly in the metric's own type
    and only then cast to double.
    """
    side = per_state.agg(*[
        agg
        for m in metrics
        for agg in (
            F.max(F.when(F.col(key) == F.lit(subject), F.col(m))).alias(f"s_{m}"),
            F.max(F.when(F.col(key) == F.lit(baseline), F.col(m))).alias(f"b_{m}"),
        )
    ])
    entries = []
    for m in metrics:
        s, b = F.col(f"s_{m}"), F.col(f"b_{m}")
        entries.append(F.struct(
            F.lit(m).alias("metric"),
            s.cast("double").alias("subject_value"),
            b.cast("double").alias("baseline_value"),
            (s - b).cast("double").alias("difference"),
            gap_pct(s, b, 1).cast("double").alias("gap_pct"),
        ))
    return side.select(F.explode(F.array(*entries)).alias("g")).select("g.*")


def _pairwise_gap_sql() -> str:
    parts = []
    for m in PAIRWISE_METRICS:
        s = f"(SELECT {m} FROM sc WHERE state = 'AK')"
        b = f"(SELECT {m} FROM sc WHERE state = 'VT')"
        parts.append(
            f"SELECT '{m}' AS metric, CAST({s} AS DOUBLE) AS subject_value, CAST({b} AS DOUBLE) AS baseline_value, "
            f"CAST({s} - {b} AS DOUBLE) AS difference, "
            f"CAST({q.ratio(f'({s} - {b}) * 100', b, 1)} AS DOUBLE) AS gap_pct"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"WITH sc AS ({a.STATE_SCORECARD_SQL.replace('ORDER BY total_population ASC NULLS LAST, c.state', '')})\n{body}"


PAIRWISE_GAP_SQL = _pairwise_gap_sql()


def top_k_share(per_state: DataFrame, k: int = 10, threshold: float = 0.50, metric: str = "avg_payment",
                measure: str = "avg_vulnerability", key: str = "state") -> DataFrame:
    """``n, matched``: of the ``k`` states highest on ``metric`` (ties by state), how many have
    ``measure`` at or above ``threshold``.  The limit is the report itself (a top-k)."""
    top = per_state.where(F.col(metric).isNotNull()).orderBy(F.desc(metric), F.asc(key)).limit(k)
    return top.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(measure) >= F.lit(threshold), True)).alias("matched"),
    )


TOP_K_SHARE_SQL = f"""
WITH {a._COST_ALL_SQL}, {a._COMM_SQL},
t AS (SELECT c.state, avg_payment, avg_vulnerability FROM cost c JOIN comm m ON c.state = m.state
      WHERE avg_payment IS NOT NULL ORDER BY avg_payment DESC, c.state ASC LIMIT 10)
SELECT CAST(COUNT(*) AS BIGINT) n, CAST(COUNT(*) FILTER (WHERE avg_vulnerability >= 0.50) AS BIGINT) matched FROM t
"""


def premium_prevalence(costs: DataFrame, year: int = a.DEFAULT_YEAR, resolved: bool = False) -> DataFrame:
    """``num_states, num_premium_states, share_pct``: states whose rural hospitals are paid more.

    One rollup per state gives both counts, so the year is resolved once.
    """
    return a.rural_and_urban_cost(costs, year, resolved).agg(
        F.count("state").alias("num_states"),
        F.count_if(F.col("rural_cost") > F.col("urban_cost")).alias("num_premium_states"),
    ).select(
        "num_states", "num_premium_states",
        decimal(share_pct("num_premium_states", "num_states", 0), 20, 0).alias("share_pct"),
    )


PREMIUM_PREVALENCE_SQL = f"""
WITH {q.current_costs(2023)},
st AS (SELECT COUNT(DISTINCT rndrng_prvdr_state_abrvtn) n FROM cur),
rp AS (SELECT COUNT(*) p FROM ({a.RURAL_PREMIUM_SQL.replace('ORDER BY rural_premium_pct DESC NULLS FIRST, state', '')}))
SELECT CAST(n AS BIGINT) num_states, CAST(p AS BIGINT) num_premium_states,
       CAST({q.ratio('p * 100', 'n', 0)} AS DECIMAL(20,0)) AS share_pct
FROM st, rp
"""


def peer_value_rank(peers: DataFrame) -> DataFrame:
    """Peer states ranked on payment and on mean rating, both descending with NULLs first."""
    cost = Window.orderBy(F.desc_nulls_first("avg_payment"))
    qual = Window.orderBy(F.desc_nulls_first("avg_quality_rating"))
    return peers.select(
        "state", "avg_payment", "avg_quality_rating",
        F.dense_rank().over(cost).alias("cost_rank"),
        F.dense_rank().over(qual).alias("quality_rank"),
    )


def peer_value_rank_sql(lo: int = a.PEER_BAND[0], hi: int = a.PEER_BAND[1]) -> str:
    return f"""
WITH p AS ({a.peer_comparison_sql(lo, hi).replace('ORDER BY avg_quality_rating DESC NULLS FIRST, c.state', '')})
SELECT state, avg_payment, avg_quality_rating,
       CAST(dense_rank() OVER (ORDER BY avg_payment DESC NULLS FIRST) AS INTEGER) AS cost_rank,
       CAST(dense_rank() OVER (ORDER BY avg_quality_rating DESC NULLS FIRST) AS INTEGER) AS quality_rank
FROM p
"""


PEER_VALUE_RANK_SQL = peer_value_rank_sql()


#: Metrics compared across states, in the order in which pairs name them.
STATE_METRICS = ("avg_payment", "avg_vulnerability", "avg_quality_rating", "patients_per_hospital")


def state_metric_correlations(costs: DataFrame, community: DataFrame, quality: DataFrame, year: int = a.DEFAULT_YEAR) -> DataFrame:
    """Pearson correlation across states for every pair of cost, vulnerability, rating and patient volume.

    A state missing from one metric still counts in the pairs of the others.  ``r`` and ``r2`` are NULL
    for fewer than two states or a constant metric.
    """
    per_state = (
        a.volume_efficiency(costs, year=year).select("state", "avg_payment", "patients_per_hospital")
        .join(a.state_community_rollup(community).select("state", "avg_vulnerability"), "state", "full")
        .join(a.state_quality_rollup(quality).select("state", "avg_quality_rating"), "state", "full")
    )
    pairs = F.array(*[
        F.struct(F.lit(x).alias("metric_x"), F.lit(y).alias("metric_y"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        for i, x in enumerate(STATE_METRICS) for y in STATE_METRICS[i + 1 :]
    ])
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    stats = per_state.select(F.inline(pairs)).groupBy("metric_x", "metric_y").agg(
        F.count(F.when(both, 1)).alias("n"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop(F.when(both, F.col("x"))).alias("vx"),
        F.var_pop(F.when(both, F.col("y"))).alias("vy"),
    )
    defined = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    r = F.when(defined, F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
    return stats.select("metric_x", "metric_y", "n", r.alias("r"), (r * r).alias("r2"))


def case_mix_adjusted_cost(costs: DataFrame, year: int = a.DEFAULT_YEAR, resolved: bool = False) -> DataFrame:
    """Each state's payment over all conditions against what its mix of conditions costs nationally.

    A state that pays the national price for every condition has a gap of 0, however costly its mix.
    """
    rows = current_cost_rows(costs, [STATE, "tot_dschrgs", "avg_tot_pymt_amt"], year=year, resolved=resolved)
    sums = rows.groupBy(F.col(STATE).alias("state"), "drg_cd").agg(
        weighted_sum("avg_tot_pymt_amt", "tot_dschrgs").alias("paid"), F.sum("tot_dschrgs").alias("patients")
    )
    prices = sums.groupBy("drg_cd").agg(decimal(ratio(F.sum("paid"), F.sum("patients"), 2), 16, 2).alias("price"))
    return (
        sums.join(prices, "drg_cd").groupBy("state").agg(
            F.sum("patients").alias("total_patients"),
            decimal(ratio(F.sum("paid"), F.sum("patients"), 2), 20, 2).alias("avg_payment"),
            decimal(weighted_mean("price", "patients"), 20, 2).alias("expected_payment"),
        )
        .withColumn("adjusted_gap_pct", decimal(gap_pct("avg_payment", "expected_payment"), 20, 1))
        .orderBy(F.desc_nulls_first("adjusted_gap_pct"), "state")
    )
