"""How far the study's figures depend on which hospitals happen to be in the data."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import decimal, ratio
from ..operators.rollups import DISCHARGES, PAYMENT
from .analyses import DEFAULT_YEAR, cost_rows

CCN = "rndrng_prvdr_ccn"
#: Redraws of the hospitals.  Their 2.5th percentile then lies at 2.5 % +- 0.25 % (one standard deviation).
REDRAWS = 4000


def poisson_times(*keys: str | Column) -> Column:
    """A Poisson number with mean 1, the same in every run for the same keys."""
    uniform = F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(2.0**53)
    shares = [math.exp(-1) / math.factorial(k) for k in range(16)]
    return reduce(add, [(uniform >= sum(shares[: k + 1])).cast("int") for k in range(16)])


def state_cost_intervals(costs: DataFrame, year: int = DEFAULT_YEAR, redraws: int = REDRAWS, resolved: bool = False) -> DataFrame:
    """Each state's weighted payment with a 95 % confidence interval.

    The costs are summed per hospital once.  In every redraw a hospital counts a random number of times, drawn from a hash of
    its id, so no state's rows are gathered and a repeated run gives the same interval.  ``lower`` and ``upper`` are null where
    the state has no payment.
    """
    hospitals = cost_rows(costs, year=year, resolved=resolved).groupBy("state", CCN).agg(
        F.sum(DISCHARGES).alias("patients"), decimal(F.sum(F.col(PAYMENT) * F.col(DISCHARGES)), 28, 2).alias("paid")
    )
    value = lambda times: decimal(ratio(F.sum(F.col("paid") * times), F.sum(F.col("patients") * times), 2), 20, 2)
    means = hospitals.groupBy("state").agg(F.count("*").alias("num_hospitals"), value(F.lit(1)).alias("avg_payment"))
    spread = hospitals.repartition(costs.sparkSession.sparkContext.defaultParallelism)  # a few rows become very many
    drawn = spread.withColumn("redraw", F.explode(F.sequence(F.lit(1), F.lit(redraws)))).withColumn("times", poisson_times(CCN, "redraw"))
    values = drawn.where("times > 0").groupBy("state", "redraw").agg(value(F.col("times")).alias("value"))
    ends = values.groupBy("state").agg(
        *[F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY value)").cast("decimal(20,2)").alias(end)
          for share, end in ((0.025, "lower"), (0.975, "upper"))]
    )
    return means.join(ends, "state", "left").select("state", "num_hospitals", "avg_payment", "lower", "upper")
