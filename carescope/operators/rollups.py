"""Rollups of each input to a region key.

Each rollup aggregates first and is joined afterwards: joining raw rows on a state would multiply
them.  A rollup has one row per region (about 50), so the joins between rollups are tiny and
adaptive execution turns them into broadcast joins at run time; no side is broadcast by hint,
because a caller may roll up to a finer key (county, hospital) whose size grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import null_sentinel
from ..functions.measures import decimal, mean, weighted_mean
from ..schemas import COMMUNITY_MEASURES

CCN = "rndrng_prvdr_ccn"
STATE = "rndrng_prvdr_state_abrvtn"
PAYMENT = "avg_tot_pymt_amt"
DISCHARGES = "tot_dschrgs"


def cost_measures(with_rows: bool = False, distinct_hospitals: bool = True) -> list[Column]:
    """Aggregates of a cost group: patients, hospitals and the discharge-weighted payment."""
    hospitals = F.count_distinct(CCN) if distinct_hospitals else F.count(CCN)
    out = [
        F.sum(DISCHARGES).alias("total_patients"),
        hospitals.alias("num_hospitals"),
        decimal(weighted_mean(PAYMENT, DISCHARGES, 2), 20, 2).alias("avg_payment"),
    ]
    if with_rows:
        out.insert(2, F.count(F.lit(1)).alias("num_rows"))
    return out


def cost_rollup(rows: DataFrame, keys: Iterable[str | Column], with_rows: bool = False) -> DataFrame:
    """``total_patients, num_hospitals[, num_rows], avg_payment`` per key of current cost rows."""
    return rows.groupBy(*keys).agg(*cost_measures(with_rows))


def clean_community(community: DataFrame, measures: Iterable[str] | None = None) -> DataFrame:
    """Tract rows with the -999 missing marker read as NULL in each analysis measure."""
    cols = list(measures) if measures is not None else [src for _, src in COMMUNITY_MEASURES]
    return community.withColumns({c: null_sentinel(c) for c in cols})


def community_measures(scale_pct: int, measures: Mapping[str, str] | None = None) -> list[Column]:
    """Population-weighted measures; the vulnerability score has 2 places, the percentages
    ``scale_pct``.  A tract whose measure is NULL still weighs in the divisor."""
    pairs = dict(COMMUNITY_MEASURES) if measures is None else dict(measures)
    out = []
    for name, src in pairs.items():
        scale = 2 if name == "avg_vulnerability" else scale_pct
        width = 10 if scale == 2 else 20
        out.append(decimal(weighted_mean(src, "e_totpop", scale), width, scale).alias(name))
    return out


def community_rollup(
    community: DataFrame,
    keys: Iterable[str | Column],
    scale_pct: int = 2,
    measures: Mapping[str, str] | None = None,
    with_tracts: bool = False,
) -> DataFrame:
    """``[num_tracts,] total_population`` and weighted measures per key of cleaned tract rows."""
    aggs = [F.sum("e_totpop").alias("total_population"), *community_measures(scale_pct, measures)]
    if with_tracts:
        aggs.insert(0, F.count(F.lit(1)).alias("num_tracts"))
    return community.groupBy(*keys).agg(*aggs)


def quality_rollup(ratings: DataFrame, keys: Iterable[str | Column]) -> DataFrame:
    """Rating counts and the rounded mean star rating per key of one release's rows."""
    return ratings.groupBy(*keys).agg(
        F.count("facility_id").alias("num_rows"),
        F.count_distinct("facility_id").alias("num_facilities"),
        F.count_distinct(F.when(F.col("overall_rating").isNotNull(), F.col("facility_id"))).alias("num_rated"),
        decimal(mean("overall_rating", 2), 10, 2).alias("avg_quality_rating"),
    )
