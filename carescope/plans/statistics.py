"""Distribution statistics of payments and hospital counts, exact and approximate.

* :func:`weighted_median_payment` — the payment the middle patient of a state received, exact,
  by digit-wise selection (:mod:`carescope.operators.quantiles`), so no state is sorted whole.
* :func:`approx_payment_quantiles` — 10th, 50th and 90th percentile of hospital payments per state
  from Spark's mergeable quantile sketch (``percentile_approx``): each map task summarises its
  rows, only sketches are shuffled.
* :func:`approx_hospital_count` — distinct hospitals per state and year from HyperLogLog++
  (``approx_count_distinct``), whose registers merge map-side: the statistic for inputs too large
  to hold the distinct ids of a hot state in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import decimal
from ..operators.quantiles import weighted_lower_median
from . import sqltext as q
from .analyses import DEFAULT_CONDITION, DEFAULT_YEAR, cost_rows

QUANTILES = (0.1, 0.5, 0.9)
# Rank error of the quantile sketch is about 1/accuracy of the group's count (0.01% here).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch; 1% keeps nearly every estimate
# within 3% of the exact count.
DISTINCT_RSD = 0.01


def weighted_median_payment(costs: DataFrame, condition: str = DEFAULT_CONDITION, year: int = DEFAULT_YEAR,
                            resolved: bool = False) -> DataFrame:
    """Per state: patients and the discharge-weighted (lower) median payment for one condition."""
    rows = cost_rows(costs, year=year, condition=condition, resolved=resolved)
    cents = (F.col("avg_tot_pymt_amt") * F.lit(100)).cast("bigint")
    med = weighted_lower_median(rows, ["state"], cents, "tot_dschrgs")
    return med.select(
        "state",
        F.col("total_weight").alias("total_patients"),
        decimal(F.col("median").cast("decimal(20,0)") / F.lit(100), 20, 2).alias("median_payment"),
    )


WEIGHTED_MEDIAN_PAYMENT_SQL = f"""
WITH {q.current_costs(2023)},
g AS (SELECT rndrng_prvdr_state_abrvtn AS state, avg_tot_pymt_amt AS p, SUM(tot_dschrgs) AS w
      FROM cur WHERE drg_desc = {q.quote(DEFAULT_CONDITION)}
        AND avg_tot_pymt_amt IS NOT NULL AND tot_dschrgs > 0 GROUP BY 1, 2),
c AS (SELECT state, p, SUM(w) OVER (PARTITION BY state ORDER BY p) AS cum,
             SUM(w) OVER (PARTITION BY state) AS tot FROM g)
SELECT state, CAST(MAX(tot) AS BIGINT) AS total_patients,
       CAST(MIN(p) FILTER (WHERE 2 * cum >= tot) AS DECIMAL(20,2)) AS median_payment
FROM c GROUP BY state
"""


def approx_payment_quantiles(costs: DataFrame, condition: str = DEFAULT_CONDITION, year: int = DEFAULT_YEAR,
                             resolved: bool = False, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per state: count of payments and approximate p10, p50, p90 (each an input value)."""
    rows = cost_rows(costs, year=year, condition=condition, resolved=resolved)
    sketch = F.percentile_approx("avg_tot_pymt_amt", list(QUANTILES), accuracy)
    out = rows.groupBy("state").agg(F.count("avg_tot_pymt_amt").alias("n"), sketch.alias("_q"))
    return out.select(
        "state", "n", *[decimal(F.col("_q")[i], 20, 2).alias(f"p{round(p * 100)}") for i, p in enumerate(QUANTILES)]
    )


def approx_hospital_count(costs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (state, year) over every delivered row: estimated distinct hospitals."""
    return costs.groupBy(F.col("rndrng_prvdr_state_abrvtn").alias("state"), "data_year").agg(
        F.approx_count_distinct("rndrng_prvdr_ccn", rsd).alias("num_hospitals")
    )
