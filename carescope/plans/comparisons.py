"""Comparisons that explain or check the study's cost findings.

Cheaper hospitals of equal rating, the sources of payment variance, and the published figures that later
releases changed.
"""

from __future__ import annotations

import datetime
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.measures import decimal
from ..operators.current import current_cost_rows, release_rows
from ..schemas import HOSPITAL_COSTS
from ..sources.writers import read_written, write_table
from . import analyses as a
from . import exports
from . import sqltext as q

CCN, STATE = "rndrng_prvdr_ccn", "rndrng_prvdr_state_abrvtn"
PAYMENT, DISCHARGES = "avg_tot_pymt_amt", "tot_dschrgs"


def cheaper_equal_care(costs: DataFrame, quality: DataFrame, year: int = a.DEFAULT_YEAR, release=None,
                       resolved: bool = False) -> DataFrame:
    """Per hospital and condition, the cheapest hospital of the state that is rated at least as well.

    The best offer is aggregated per (condition, state, least rating) before rows meet it, so no row is ever
    compared with the other hospitals of its state.  Rows without a cheaper offer, a payment or a rating are
    left out.
    """
    ratings = release_rows(quality, release).groupBy(F.col("facility_id").alias(CCN)).agg(F.max("overall_rating").alias("rating"))
    rows = (
        current_cost_rows(costs, [STATE, PAYMENT, DISCHARGES], year=year, resolved=resolved)
        .where(F.col(PAYMENT).isNotNull())
        .join(ratings.where(F.col("rating").isNotNull()), CCN)
        .select(F.col(CCN).alias("ccn"), "drg_cd", F.col(STATE).alias("state"), F.col(PAYMENT).alias("payment"), "rating", DISCHARGES)
    )
    offer = F.struct(F.col("payment").alias("payment"), (-F.col("rating")).alias("minus_rating"), F.col("ccn").alias("ccn"))
    by_rating = rows.groupBy("drg_cd", "state", "rating").agg(F.min(offer).alias("offer"))
    best = (
        by_rating.select("drg_cd", "state", "offer", F.explode(F.sequence(F.lit(1), F.col("rating"))).alias("rating"))
        .groupBy("drg_cd", "state", "rating").agg(F.min("offer").alias("best"))
    )
    saving = decimal(F.col("payment") - F.col("best.payment"), 13, 2)
    return rows.join(best, ["drg_cd", "state", "rating"]).where(F.col("best.payment") < F.col("payment")).select(
        "ccn", "drg_cd", "state", "payment", "rating",
        F.col("best.ccn").alias("best_ccn"),
        F.col("best.payment").alias("best_payment"),
        (-F.col("best.minus_rating")).alias("best_rating"),
        saving.alias("saving"),
        decimal(saving * F.col(DISCHARGES), 34, 2).alias("total_saving"),
    )


CHEAPER_EQUAL_CARE_SQL = f"""
WITH {q.current_costs(2023)}, {q.release_ratings()},
r AS (SELECT DISTINCT facility_id, overall_rating FROM rat WHERE overall_rating IS NOT NULL),
c AS (SELECT rndrng_prvdr_ccn ccn, drg_cd, rndrng_prvdr_state_abrvtn state, avg_tot_pymt_amt payment, overall_rating rating, tot_dschrgs
      FROM cur JOIN r ON facility_id = rndrng_prvdr_ccn WHERE avg_tot_pymt_amt IS NOT NULL)
SELECT c.ccn, c.drg_cd, c.state, c.payment, c.rating, o.ccn best_ccn, o.payment best_payment, o.rating best_rating,
       CAST(c.payment - o.payment AS DECIMAL(13,2)) saving,
       CAST((c.payment - o.payment) * c.tot_dschrgs AS DECIMAL(34,2)) total_saving
FROM c JOIN c o ON o.drg_cd = c.drg_cd AND o.state = c.state AND o.rating >= c.rating AND o.payment < c.payment
QUALIFY row_number() OVER (PARTITION BY c.ccn, c.drg_cd ORDER BY o.payment, o.rating DESC, o.ccn) = 1
"""


def payment_variance_sources(costs: DataFrame, year: int = a.DEFAULT_YEAR, resolved: bool = False) -> DataFrame:
    """Discharge-weighted variance of payments, split into parts due to condition, state and hospital.

    One aggregate per (condition, state) carries exact sums; the parts follow from those few rows.  The
    unpartitioned window sees one row per condition code.
    """
    x, w = F.col(PAYMENT), F.col(DISCHARGES)
    rows = current_cost_rows(costs, [STATE, PAYMENT, DISCHARGES], year=year, resolved=resolved).where(x.isNotNull() & (w > 0))
    paid, paid2 = F.sum(x * w).cast("double"), F.sum(decimal(x * x, 24, 4) * decimal(w, 13, 0)).cast("double")
    groups = rows.groupBy("drg_cd", STATE).agg(
        F.sum(w).cast("double").alias("w"), paid.alias("paid"), F.min(x).alias("low"), F.max(x).alias("high"), paid2.alias("paid2")
    )
    code = Window.partitionBy("drg_cd")
    code_mean = F.sum("paid").over(code) / F.sum("w").over(code)
    one_price = F.col("low") == F.col("high")
    within = F.when(one_price, 0.0).otherwise(F.greatest(F.lit(0.0), F.col("paid2") - F.col("paid") * F.col("paid") / F.col("w")))
    codes = groups.select(
        "drg_cd", "w", "paid", "low", "high", within.alias("hospital"),
        (F.col("w") * F.pow(F.col("paid") / F.col("w") - code_mean, F.lit(2))).alias("state"),
    ).groupBy("drg_cd").agg(
        *[F.sum(c).alias(c) for c in ("w", "paid", "hospital", "state")], F.min("low").alias("low"), F.max("high").alias("high")
    )
    whole = Window.partitionBy()
    mean = F.sum("paid").over(whole) / F.sum("w").over(whole)
    parts = codes.withColumn("condition", F.col("w") * F.pow(F.col("paid") / F.col("w") - mean, F.lit(2))).agg(
        (F.min("low") < F.max("high")).alias("varies"),
        *[(F.sum(c) / F.sum("w")).alias(c) for c in ("condition", "state", "hospital")],
    )
    # Equal payments have no variance at all, whatever the rounding of their means.
    parts = parts.select(*[F.when(F.col("varies"), F.col(c)).when(~F.col("varies"), 0.0).alias(c) for c in ("condition", "state", "hospital")])
    total = F.col("condition") + F.col("state") + F.col("hospital")
    entries = [F.struct(F.lit(name).alias("source"), value.alias("variance"), (value * 100 / F.nullif(total, F.lit(0.0))).alias("share_pct"))
               for name, value in [*((c, F.col(c)) for c in ("condition", "state", "hospital")), ("total", total)]]
    return parts.select(F.inline(F.array(*entries)))


PAYMENT_VARIANCE_SOURCES_SQL = f"""
WITH {q.current_costs(2023)},
r AS (SELECT drg_cd, rndrng_prvdr_state_abrvtn st, CAST(avg_tot_pymt_amt AS DOUBLE) x, CAST(tot_dschrgs AS DOUBLE) w
      FROM cur WHERE avg_tot_pymt_amt IS NOT NULL AND tot_dschrgs > 0),
m AS (SELECT x, w, SUM(x * w) OVER () / SUM(w) OVER () m,
             SUM(x * w) OVER (PARTITION BY drg_cd) / SUM(w) OVER (PARTITION BY drg_cd) mc,
             SUM(x * w) OVER (PARTITION BY drg_cd, st) / SUM(w) OVER (PARTITION BY drg_cd, st) ms FROM r),
v AS (SELECT unnest(['condition', 'state', 'hospital', 'total']) source,
             unnest([SUM(w * (mc - m) ** 2), SUM(w * (ms - mc) ** 2), SUM(w * (x - ms) ** 2), SUM(w * (x - m) ** 2)]) / SUM(w) variance,
             SUM(w * (x - m) ** 2) / SUM(w) total FROM m)
SELECT source, variance, variance * 100 / NULLIF(total, 0) share_pct FROM v
"""


#: Results whose published figures are compared between two states of the data.
TRACKED_RESULTS = ("state_cost_ranking", "peer_comparison", "rural_premium", "cost_vs_vulnerability", "cost_vs_quality", "volume_efficiency")


def _figures(costs: DataFrame, community: DataFrame, quality: DataFrame, when: str) -> DataFrame:
    """One row (result, state, figure, value as text, ``when``) per published figure."""
    results = exports.eleven_analyses(costs, community, quality, resolved=True)
    long = []
    for name in TRACKED_RESULTS:
        result = results[name]
        figures = [F.struct(F.lit(c).alias("figure"), F.col(c).cast("string").alias("value")) for c in result.columns if c != "state"]
        long.append(result.select(F.lit(name).alias("result"), "state", F.inline(F.array(*figures)), F.lit(when).alias("when")))
    return reduce(DataFrame.unionByName, long)


def study_release_changes(spark: SparkSession, costs: DataFrame, community: DataFrame, quality: DataFrame, target: str,
                          known_at: datetime.datetime = datetime.datetime(2024, 7, 1, tzinfo=datetime.timezone.utc),
                          year: int = a.DEFAULT_YEAR) -> DataFrame:
    """Published figures that differ between the data known at ``known_at`` and all data.

    Current rows are resolved once for each of the two and written under the new folder ``target``; the six
    results read them from there.  A state missing from a result has no figures.
    """
    moment = F.lit(known_at)
    columns = [STATE, "drg_desc", "rndrng_prvdr_ruca", PAYMENT, DISCHARGES]
    both = []
    for when, rows, ratings in (
        ("before", costs.where(F.col("received_at") <= moment), quality.where(F.col("release_date") <= moment)),
        ("after", costs, quality),
    ):
        path = write_table(current_cost_rows(rows, columns, year=year), os.path.join(target, when))
        both.append(_figures(read_written(spark, path, HOSPITAL_COSTS), community, ratings, when))
    values = [F.max(F.when(F.col("when") == w, F.col("value"))).alias(w) for w in ("before", "after")]
    return both[0].unionByName(both[1]).groupBy("result", "state", "figure").agg(*values).where(~F.col("before").eqNullSafe(F.col("after")))
