"""Trends across releases: star ratings per state and rating release, payment per condition
and year.

Both aggregate first and compare afterwards: the previous release (or year) is looked up with a
window over the aggregated rows, which hold a handful of releases per state or a few years per
condition code, never the input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import clean_state, parse_rating
from ..functions.measures import decimal, gap_pct, mean, weighted_mean
from ..operators.current import current_cost_rows
from . import sqltext as q


def state_rating_trend(quality: DataFrame) -> DataFrame:
    """Per cleaned state and rating release: facilities, rated facilities and the mean star
    rating (copies once), with the previous release's mean and the change since it."""
    facilities = (
        quality.select("facility_id", "release_date", clean_state("state").alias("state"),
                       parse_rating("hospital_overall_rating").alias("overall_rating"))
        .dropDuplicates(["facility_id", "release_date"])
    )
    per_release = facilities.groupBy("state", "release_date").agg(
        F.count(F.lit(1)).alias("num_facilities"),
        F.count("overall_rating").alias("num_rated"),
        decimal(mean("overall_rating", 2), 10, 2).alias("avg_quality_rating"),
    )
    w = Window.partitionBy("state").orderBy("release_date")
    return per_release.select(
        "state", "release_date", "num_facilities", "num_rated", "avg_quality_rating",
        F.lag("release_date").over(w).alias("previous_release"),
        F.lag("avg_quality_rating").over(w).alias("previous_rating"),
    ).withColumn("rating_change", decimal(F.col("avg_quality_rating") - F.col("previous_rating"), 10, 2))


STATE_RATING_TREND_SQL = f"""
WITH f AS (SELECT DISTINCT ON (facility_id, release_date) facility_id, release_date, upper(trim(state)) AS state,
             CASE WHEN trim(hospital_overall_rating) IN ('1','2','3','4','5')
                  THEN CAST(trim(hospital_overall_rating) AS INTEGER) END AS overall_rating
           FROM hospital_quality),
r AS (SELECT state, release_date, CAST(COUNT(*) AS BIGINT) AS num_facilities,
             CAST(COUNT(overall_rating) AS BIGINT) AS num_rated,
             CAST({q.ratio('SUM(overall_rating)', 'COUNT(overall_rating)', 2)} AS DECIMAL(10,2)) AS avg_quality_rating
      FROM f GROUP BY 1, 2)
SELECT state, release_date, num_facilities, num_rated, avg_quality_rating,
       lag(release_date) OVER w AS previous_release, lag(avg_quality_rating) OVER w AS previous_rating,
       CAST(avg_quality_rating - lag(avg_quality_rating) OVER w AS DECIMAL(10,2)) AS rating_change
FROM r WINDOW w AS (PARTITION BY state ORDER BY release_date)
"""


def condition_cost_trend(costs: DataFrame, resolved: bool = False) -> DataFrame:
    """Per condition code and year over all releases: patients, hospitals and weighted payment,
    with the relative change from the year before (NULL when that year is missing).

    Current rows name a hospital once per code and year, so counting them counts the hospitals."""
    rows = current_cost_rows(costs, ["tot_dschrgs", "avg_tot_pymt_amt"], resolved=resolved)
    agg = rows.groupBy("drg_cd", "data_year").agg(
        F.sum("tot_dschrgs").alias("total_patients"),
        F.count("rndrng_prvdr_ccn").alias("num_hospitals"),
        decimal(weighted_mean("avg_tot_pymt_amt", "tot_dschrgs", 2), 20, 2).alias("avg_payment"),
    )
    w = Window.partitionBy("drg_cd").orderBy("data_year")
    prev = F.when(F.lag("data_year").over(w) == F.col("data_year") - 1, F.lag("avg_payment").over(w))
    return agg.withColumn("change_pct", decimal(gap_pct("avg_payment", prev, 1), 20, 1))


CONDITION_COST_TREND_SQL = f"""
WITH {q.current_costs(None)},
agg AS (SELECT drg_cd, data_year, CAST(SUM(tot_dschrgs) AS BIGINT) AS total_patients,
               CAST(COUNT(DISTINCT rndrng_prvdr_ccn) AS BIGINT) AS num_hospitals,
               CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS avg_payment
        FROM cur GROUP BY 1, 2)
SELECT a.drg_cd, a.data_year, a.total_patients, a.num_hospitals, a.avg_payment,
       CAST({q.ratio('(a.avg_payment - p.avg_payment) * 100', 'p.avg_payment', 1)} AS DECIMAL(20,1)) AS change_pct
FROM agg a LEFT JOIN agg p ON a.drg_cd = p.drg_cd AND p.data_year = a.data_year - 1
"""
