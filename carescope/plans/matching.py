"""The rural premium between comparable hospitals, by propensity matching."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import area_type, valid_ruca
from ..functions.measures import decimal, gap_pct, ratio
from ..operators.rollups import DISCHARGES, PAYMENT
from ..sources.writers import read_written, write_table
from .analyses import DEFAULT_YEAR, cost_rows

CCN, RUCA = "rndrng_prvdr_ccn", "rndrng_prvdr_ruca"


def hospital_profiles(costs: DataFrame, year: int = DEFAULT_YEAR, resolved: bool = False) -> DataFrame:
    """Rural and urban hospitals (``ccn, state, rural``) with ``patients``, ``conditions``, ``paid`` in total, and
    ``expected``: the mean of what their conditions cost nationally.

    Only rows with payment and discharges above 0 count.  A hospital's smallest valid area code says where it lies.
    """
    rows = cost_rows(costs, [CCN, "drg_cd", RUCA], year=year, resolved=resolved).where((F.col(PAYMENT) > 0) & (F.col(DISCHARGES) > 0))
    paid = F.sum(F.col(PAYMENT) * F.col(DISCHARGES))
    national = rows.groupBy("drg_cd").agg((paid.cast("double") / F.sum(DISCHARGES)).alias("usual"))
    area = area_type(F.min(F.when(valid_ruca(RUCA), F.col(RUCA))))
    return (
        rows.join(national, "drg_cd")
        .groupBy(F.col(CCN).alias("ccn"))
        .agg(
            F.min("state").alias("state"), (area == "rural").alias("rural"), area.alias("area"),
            F.sum(DISCHARGES).alias("patients"), F.count("*").alias("conditions"), decimal(paid, 28, 2).alias("paid"),
            (F.sum(F.col("usual") * F.col(DISCHARGES)) / F.sum(DISCHARGES)).alias("expected"),
        )
        .where(F.col("area").isin("rural", "urban"))
        .drop("area")
    )


def log_odds(rows: DataFrame, label: str, features: list[Column]) -> Column:
    """The log-odds of ``label`` by a logistic regression on the standardised ``features``, slopes shrunk by half their squares.

    Newton steps, each one aggregate over ``rows``; a step that overshoots is halved.  Both labels must occur.
    """
    moments = rows.agg(*[f(x) for x in features for f in (F.avg, F.stddev_pop)]).first()
    x = [F.lit(1.0)] + [(f - mean) / (sd or 1.0) for f, mean, sd in zip(features, moments[::2], moments[1::2])]
    n, penalty = len(x), np.diag([0.0] + [1.0] * len(features))
    score = lambda w: sum((float(a) * b for a, b in zip(w[1:], x[1:])), F.lit(float(w[0])))
    y = F.col(label).cast("double")
    weights = last = np.zeros(n)
    best = -np.inf
    for _ in range(100):
        s = score(weights)
        p = 1 / (1 + F.exp(-s))
        likelihood = F.sum(y * s - F.greatest(s, F.lit(0.0)) - F.log1p(F.exp(-F.abs(s))))
        sums = rows.agg(likelihood, *[F.sum((y - p) * a) for a in x], *[F.sum(p * (1 - p) * a * b) for a in x for b in x]).first()
        value = sums[0] - weights @ penalty @ weights / 2
        if value < best - 1e-9 * abs(best):
            weights = (weights + last) / 2
            continue
        step = np.linalg.solve(np.reshape(sums[n + 1 :], (n, n)) + penalty, np.array(sums[1 : n + 1]) - penalty @ weights)
        last, best, weights = weights, value, weights + step
        if np.abs(step).max() < 1e-10:
            break
    return score(weights)


def nearest_urban(scored: DataFrame) -> DataFrame:
    """Each rural hospital with ``match``, its state's urban hospital of the nearest ``score`` (ties to the smaller ccn).

    The nearest one is the next in score order on either side, so hospitals are sorted within their state and never paired.
    """
    other = F.struct("ccn", "score", "paid", "patients", "expected")
    same = Window.partitionBy("state", "rural", "score").orderBy("ccn")
    first = scored.withColumn("urban", F.when(~F.col("rural") & (F.row_number().over(same) == 1), other))
    sides = [Window.partitionBy("state").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
             for order in (F.asc("score"), F.desc("score"))]
    near = [F.last("urban", ignorenulls=True).over(side) for side in sides]
    found = first.withColumn("below", near[0]).withColumn("above", near[1]).where("rural")
    gap = lambda side: F.when(F.col(side).isNotNull(), F.struct(F.abs(F.col(side)["score"] - F.col("score")).alias("gap"), F.col(side)["ccn"].alias("ccn"), F.col(side).alias("match")))
    return found.withColumn("match", F.least(gap("below"), gap("above"))["match"]).where("match is not null").drop("urban", "below", "above", "rural")


def matched_rural_premium(costs: DataFrame, path: str, year: int = DEFAULT_YEAR, resolved: bool = False) -> DataFrame:
    """Per state, what its rural hospitals are paid and what similar urban ones would be paid for the same care.

    Hospitals are similar if their patients, number of conditions and expected payment make them equally likely to be
    rural.  A match's payment is carried over as its ratio to what is expected for its own conditions.  The matched
    pairs are written with both scores to ``pairs`` in the new folder ``path``.  States without a match have no row.
    """
    spark, profiles = costs.sparkSession, hospital_profiles(costs, year, resolved)
    hospitals = read_written(spark, write_table(profiles, f"{path}/hospitals"), profiles.schema)
    if hospitals.select("rural").distinct().count() == 2:
        score = log_odds(hospitals, "rural", [F.log("patients"), F.col("conditions").cast("double"), F.log("expected")])
    else:
        score = F.lit(0.0)  # nothing to match
    pairs = nearest_urban(hospitals.withColumn("score", score))
    relative = F.col("match.paid").cast("double") / F.col("match.patients") / F.col("match.expected")
    pairs = pairs.select("state", "ccn", "score", "patients", "paid", F.col("match.ccn").alias("match_ccn"),
                         F.col("match.score").alias("match_score"), (F.col("expected") * relative).alias("urban_payment"))
    pairs = read_written(spark, write_table(pairs, f"{path}/pairs"), pairs.schema)
    urban = F.sum(F.col("urban_payment") * F.col("patients")) / F.sum("patients")
    return (
        pairs.groupBy("state")
        .agg(F.count("*").alias("num_matched"), decimal(ratio(F.sum("paid"), F.sum("patients"), 2), 20, 2).alias("rural_cost"),
             decimal(F.round(urban, 2), 20, 2).alias("urban_cost"))
        .withColumn("premium_pct", decimal(gap_pct("rural_cost", "urban_cost", 1), 20, 1))
    )
