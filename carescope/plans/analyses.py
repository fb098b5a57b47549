"""The eleven regional analyses and the three reusable state rollups.

Each function takes the raw inputs (or, with ``resolved=True``, the curated cost table) and returns
a lazy DataFrame.  Cost analyses resolve current rows of one service year first, carrying only the
columns they need; then they aggregate per region, and only the per-region rollups are joined.
Every division is the exact rounded ratio of :mod:`carescope.functions.measures`, and later steps
(bands, ranks, gaps) see the rounded values.

Each analysis has a DuckDB statement beside it (``*_SQL``) that states the same result
independently; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import area_type, quality_category, valid_ruca, vulnerability_category
from ..functions.measures import decimal, gap_pct, ratio, weighted_mean
from ..operators.current import current_cost_rows, release_rows
from ..operators.rollups import clean_community, community_rollup, cost_rollup, quality_rollup
from ..schemas import COMMUNITY_MEASURES
from . import sqltext as q

DEFAULT_CONDITION = q.DEFAULT_CONDITION
DEFAULT_YEAR = 2023
DEFAULT_STATES = ("AK", "VT")
DEFAULT_STATE = "AK"
PEER_BAND = (500_000, 1_000_000)

_MEASURE_SOURCES = [src for _, src in COMMUNITY_MEASURES]

CCN = "rndrng_prvdr_ccn"
STATE = "rndrng_prvdr_state_abrvtn"
COST_COLUMNS = [STATE, "tot_dschrgs", "avg_tot_pymt_amt"]


def cost_rows(costs: DataFrame, extra: Sequence[str] = (), year: int = DEFAULT_YEAR,
              condition: str | None = None, resolved: bool = False) -> DataFrame:
    """Current rows of ``year`` with the state renamed, optionally of one condition text.

    A restatement may change a row's text but not its code, so only the codes that carry the text in any row
    are resolved.  They are a part of the fixed code list, which bounds the broadcast.
    """
    if condition is not None and not resolved:
        texts = costs.where((F.col("data_year") == F.lit(year)) & (F.col("drg_desc") == F.lit(condition)))
        costs = costs.join(F.broadcast(texts.select("drg_cd").distinct()), "drg_cd", "left_semi")
    cols = [*COST_COLUMNS, *extra, *(["drg_desc"] if condition is not None else [])]
    rows = current_cost_rows(costs, cols, year=year, resolved=resolved)
    if condition is not None:
        rows = rows.where(F.col("drg_desc") == F.lit(condition))
    return rows.withColumnRenamed(STATE, "state")


# ---------------------------------------------------------------------------------------------
# Reusable rollups


def state_cost_rollup(costs: DataFrame, condition: str | None = None, year: int = DEFAULT_YEAR,
                      resolved: bool = False) -> DataFrame:
    """Per state: patients, distinct hospitals, current rows and weighted payment."""
    rows = cost_rows(costs, year=year, condition=condition, resolved=resolved)
    return cost_rollup(rows, ["state"], with_rows=True)


STATE_COST_ROLLUP_SQL = f"""
WITH {q.current_costs(2023)}
SELECT rndrng_prvdr_state_abrvtn AS state,
       CAST(SUM(tot_dschrgs) AS BIGINT) AS total_patients,
       CAST(COUNT(DISTINCT rndrng_prvdr_ccn) AS BIGINT) AS num_hospitals,
       CAST(COUNT(*) AS BIGINT) AS num_rows,
       CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS avg_payment
FROM cur GROUP BY 1
"""


def state_community_rollup(community: DataFrame, scale: int = 2) -> DataFrame:
    """Per state: tracts, population and population-weighted vulnerability profile."""
    tracts = community.select(F.col("st_abbr").alias("state"), "e_totpop", *_MEASURE_SOURCES)
    cleaned = clean_community(tracts)
    return community_rollup(cleaned, ["state"], scale_pct=scale, with_tracts=True)


STATE_COMMUNITY_ROLLUP_SQL = f"""
WITH {q.community_clean()}
SELECT st_abbr AS state, CAST(COUNT(*) AS BIGINT) AS num_tracts,
       CAST(SUM(e_totpop) AS BIGINT) AS total_population,
       {q.community_measures(2, 'DECIMAL(10,2)')}
FROM com GROUP BY 1
"""


def state_quality_rollup(quality: DataFrame, release=None) -> DataFrame:
    """Per cleaned state of one rating release: rows, facilities, rated facilities, mean rating."""
    return quality_rollup(release_rows(quality, release), ["state"])


STATE_QUALITY_ROLLUP_SQL = f"""
WITH {q.release_ratings()}
SELECT state, CAST(COUNT(facility_id) AS BIGINT) AS num_rows,
       CAST(COUNT(DISTINCT facility_id) AS BIGINT) AS num_facilities,
       CAST(COUNT(DISTINCT CASE WHEN overall_rating IS NOT NULL THEN facility_id END) AS BIGINT) AS num_rated,
       CAST({q.ratio('SUM(overall_rating)', 'COUNT(overall_rating)', 2)} AS DECIMAL(10,2)) AS avg_quality_rating
FROM rat GROUP BY 1
"""


def _quality_by_state(quality: DataFrame, release=None, distinct: bool = False) -> DataFrame:
    """``num_rated_hospitals`` (rows, or distinct ids) and the mean rating per cleaned state."""
    rolled = state_quality_rollup(quality, release)
    count = "num_facilities" if distinct else "num_rows"
    return rolled.select("state", F.col(count).alias("num_rated_hospitals"), "avg_quality_rating")


def _community_by_state(community: DataFrame, scale: int) -> DataFrame:
    return state_community_rollup(community, scale).drop("num_tracts")


# ---------------------------------------------------------------------------------------------
# The eleven analyses


def condition_prevalence(costs: DataFrame, year: int = DEFAULT_YEAR, resolved: bool = False) -> DataFrame:
    """Hospitals and patients per condition text, most widely treated first."""
    rows = current_cost_rows(costs, ["drg_desc", "tot_dschrgs"], year=year, resolved=resolved)
    return (
        rows.groupBy(F.col("drg_desc").alias("condition_name"))
        .agg(F.count_distinct(CCN).alias("num_hospitals"), F.sum("tot_dschrgs").alias("total_patients"))
        .orderBy(F.desc_nulls_first("num_hospitals"), "condition_name")
    )


CONDITION_PREVALENCE_SQL = f"""
WITH {q.current_costs(2023)}
SELECT drg_desc AS condition_name, CAST(COUNT(DISTINCT rndrng_prvdr_ccn) AS BIGINT) AS num_hospitals,
       CAST(SUM(tot_dschrgs) AS BIGINT) AS total_patients
FROM cur GROUP BY 1 ORDER BY num_hospitals DESC NULLS FIRST, condition_name
"""


def state_cost_ranking(costs: DataFrame, condition: str = DEFAULT_CONDITION, year: int = DEFAULT_YEAR,
                       resolved: bool = False) -> DataFrame:
    """Discharge-weighted payment per state for one condition, costliest first."""
    rows = cost_rows(costs, year=year, condition=condition, resolved=resolved)
    return (
        cost_rollup(rows, ["state"])
        .select("state", "total_patients", "num_hospitals", "avg_payment")
        .orderBy(F.desc_nulls_first("avg_payment"), "state")
    )


STATE_COST_RANKING_SQL = f"""
WITH {q.current_costs(2023)}
SELECT rndrng_prvdr_state_abrvtn AS state, {q.cost_measures()}
FROM cur WHERE drg_desc = {q.quote(DEFAULT_CONDITION)}
GROUP BY 1 ORDER BY avg_payment DESC NULLS FIRST, state
"""


def area_cost_breakdown(costs: DataFrame, state: str = DEFAULT_STATE, condition: str = DEFAULT_CONDITION,
                        year: int = DEFAULT_YEAR, resolved: bool = False) -> DataFrame:
    """Weighted payment by urban, suburban and rural area of one state; NULL area kept."""
    rows = cost_rows(costs, ["rndrng_prvdr_ruca"], year=year, condition=condition, resolved=resolved)
    rows = rows.where(F.col("state") == F.lit(state))
    return (
        cost_rollup(rows, [area_type("rndrng_prvdr_ruca").alias("area_type")])
        .select("area_type", "avg_payment", "total_patients", "num_hospitals")
        .orderBy(F.desc_nulls_first("avg_payment"), F.asc_nulls_first("area_type"))
    )


AREA_COST_BREAKDOWN_SQL = f"""
WITH {q.current_costs(2023)}
SELECT {q.area_type()} AS area_type,
       CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS avg_payment,
       CAST(SUM(tot_dschrgs) AS BIGINT) AS total_patients,
       CAST(COUNT(DISTINCT rndrng_prvdr_ccn) AS BIGINT) AS num_hospitals
FROM cur WHERE drg_desc = {q.quote(DEFAULT_CONDITION)} AND rndrng_prvdr_state_abrvtn = 'AK'
GROUP BY 1 ORDER BY avg_payment DESC NULLS FIRST, area_type NULLS FIRST
"""

_SCORE_COLUMNS = [
    "state", "avg_payment", "total_patients", "num_hospitals", "total_population", "avg_vulnerability",
    "pct_poverty", "pct_uninsured", "pct_unemployed", "pct_elderly", "pct_youth", "pct_disabled",
]


def state_comparison(costs: DataFrame, community: DataFrame, states: Sequence[str] = DEFAULT_STATES,
                     condition: str = DEFAULT_CONDITION, year: int = DEFAULT_YEAR,
                     resolved: bool = False) -> DataFrame:
    """Cost of one condition beside population and vulnerability measures for chosen states."""
    rows = cost_rows(costs, year=year, condition=condition, resolved=resolved)
    rows = rows.where(F.col("state").isin(*states))
    tracts = community.where(F.col("st_abbr").isin(*states))
    joined = cost_rollup(rows, ["state"]).join(_community_by_state(tracts, 1), "state", "inner")
    return joined.select(*_SCORE_COLUMNS).orderBy(F.asc_nulls_last("total_population"), "state")


def _comparison_sql(pct_scale: int, pct_type: str, states: str) -> str:
    return f"""{q.current_costs(2023)},
{q.community_clean()},
cost AS (SELECT rndrng_prvdr_state_abrvtn AS state, {q.cost_measures()}
         FROM cur WHERE drg_desc = {q.quote(DEFAULT_CONDITION)} GROUP BY 1),
comm AS (SELECT st_abbr AS state, CAST(SUM(e_totpop) AS BIGINT) AS total_population,
       {q.community_measures(pct_scale, pct_type)}
         FROM com GROUP BY 1)"""


STATE_COMPARISON_SQL = f"""
WITH {_comparison_sql(1, 'DECIMAL(20,1)', "'AK','VT'")}
SELECT c.state, avg_payment, total_patients, num_hospitals, total_population, avg_vulnerability,
       pct_poverty, pct_uninsured, pct_unemployed, pct_elderly, pct_youth, pct_disabled
FROM cost c JOIN comm m ON c.state = m.state
WHERE c.state IN ('AK', 'VT')
ORDER BY total_population ASC NULLS LAST, c.state
"""


def state_scorecard(costs: DataFrame, community: DataFrame, quality: DataFrame,
                    states: Sequence[str] = DEFAULT_STATES, condition: str = DEFAULT_CONDITION,
                    year: int = DEFAULT_YEAR, release=None, resolved: bool = False) -> DataFrame:
    """State comparison plus rated-facility rows and the mean star rating."""
    comparison = state_comparison(costs, community, states, condition, year, resolved)
    ratings = _quality_by_state(quality, release).where(F.col("state").isin(*states))
    return (
        comparison.join(ratings, "state", "inner")
        .select(*_SCORE_COLUMNS, "num_rated_hospitals", "avg_quality_rating")
        .orderBy(F.asc_nulls_last("total_population"), "state")
    )


STATE_SCORECARD_SQL = f"""
WITH {_comparison_sql(1, 'DECIMAL(20,1)', "'AK','VT'")},
{q.release_ratings()},
qual AS (SELECT state, CAST(COUNT(facility_id) AS BIGINT) AS num_rated_hospitals,
         CAST({q.ratio('SUM(overall_rating)', 'COUNT(overall_rating)', 2)} AS DECIMAL(10,2)) AS avg_quality_rating
         FROM rat GROUP BY 1)
SELECT c.state, avg_payment, total_patients, num_hospitals, total_population, avg_vulnerability,
       pct_poverty, pct_uninsured, pct_unemployed, pct_elderly, pct_youth, pct_disabled,
       num_rated_hospitals, avg_quality_rating
FROM cost c JOIN comm m ON c.state = m.state JOIN qual r ON c.state = r.state
WHERE c.state IN ('AK', 'VT')
ORDER BY total_population ASC NULLS LAST, c.state
"""


def peer_comparison(costs: DataFrame, community: DataFrame, quality: DataFrame,
                    lo: int = PEER_BAND[0], hi: int = PEER_BAND[1], condition: str = DEFAULT_CONDITION,
                    year: int = DEFAULT_YEAR, release=None, resolved: bool = False) -> DataFrame:
    """Scorecard of the states whose population lies in ``[lo, hi]``, ranked by mean rating.

    The band keeps whole-state totals, so it is applied to the community rollup before the join.
    The rank window has no partition: it sees one row per peer state, at most one per state.
    """
    rows = cost_rows(costs, year=year, condition=condition, resolved=resolved)
    peers = _community_by_state(community, 2).where(F.col("total_population").between(lo, hi))
    joined = (
        cost_rollup(rows, ["state"])
        .join(peers, "state", "inner")
        .join(_quality_by_state(quality, release, distinct=True), "state", "inner")
    )
    rank = F.dense_rank().over(Window.orderBy(F.desc_nulls_first("avg_quality_rating")))
    return (
        joined.select(
            "state", "total_patients", "avg_payment", "num_hospitals", "total_population",
            "avg_vulnerability", "pct_poverty", "pct_uninsured", "pct_unemployed", "pct_elderly",
            "pct_youth", "pct_disabled", "num_rated_hospitals", "avg_quality_rating",
            rank.alias("quality_rank"),
        )
        .orderBy(F.desc_nulls_first("avg_quality_rating"), "state")
    )


def peer_comparison_sql(lo: int = PEER_BAND[0], hi: int = PEER_BAND[1]) -> str:
    return f"""
WITH {_comparison_sql(2, 'DECIMAL(10,2)', '')},
{q.release_ratings()},
qual AS (SELECT state, CAST(COUNT(DISTINCT facility_id) AS BIGINT) AS num_rated_hospitals,
         CAST({q.ratio('SUM(overall_rating)', 'COUNT(overall_rating)', 2)} AS DECIMAL(10,2)) AS avg_quality_rating
         FROM rat GROUP BY 1)
SELECT c.state, total_patients, avg_payment, num_hospitals, total_population, avg_vulnerability,
       pct_poverty, pct_uninsured, pct_unemployed, pct_elderly, pct_youth, pct_disabled,
       num_rated_hospitals, avg_quality_rating,
       CAST(dense_rank() OVER (ORDER BY avg_quality_rating DESC NULLS FIRST) AS INTEGER) AS quality_rank
FROM cost c JOIN comm m ON c.state = m.state JOIN qual r ON c.state = r.state
WHERE total_population BETWEEN {lo} AND {hi}
ORDER BY avg_quality_rating DESC NULLS FIRST, c.state
"""


PEER_COMPARISON_SQL = peer_comparison_sql()


def rural_and_urban_cost(costs: DataFrame, year: int = DEFAULT_YEAR, resolved: bool = False,
                         by: Sequence[str] = ()) -> DataFrame:
    """Per state: the rounded weighted payments of rural and of urban rows, side by side.

    Only rows with a valid area code (1-10) have an area, but every state with a current row is listed.
    ``by`` adds grouping columns ahead of the state (such as the condition code).
    """
    rows = cost_rows(costs, ["rndrng_prvdr_ruca", *by], year=year, resolved=resolved)
    area = F.when(valid_ruca("rndrng_prvdr_ruca"), area_type("rndrng_prvdr_ruca"))
    per_area = rows.groupBy(*by, "state", area.alias("area_type")).agg(
        decimal(weighted_mean("avg_tot_pymt_amt", "tot_dschrgs", 2), 20, 2).alias("cost")
    )
    return per_area.groupBy(*by, "state").agg(
        F.max(F.when(F.col("area_type") == "rural", F.col("cost"))).alias("rural_cost"),
        F.max(F.when(F.col("area_type") == "urban", F.col("cost"))).alias("urban_cost"),
    )


def rural_premium(costs: DataFrame, year: int = DEFAULT_YEAR, resolved: bool = False,
                  by: Sequence[str] = ()) -> DataFrame:
    """States whose rural hospitals are paid more than urban ones over all conditions.

    ``by`` compares them within further groups (such as the condition code).
    """
    diff = F.col("rural_cost") - F.col("urban_cost")
    return (
        rural_and_urban_cost(costs, year, resolved, by)
        .where(F.col("rural_cost") > F.col("urban_cost"))
        .select(
            *by, "state", "rural_cost", "urban_cost",
            decimal(diff, 20, 2).alias("cost_difference"),
            decimal(gap_pct("rural_cost", "urban_cost", 1), 20, 1).alias("rural_premium_pct"),
        )
        .orderBy(F.desc_nulls_first("rural_premium_pct"), *by, "state")
    )


def rural_premium_sql(by: str = "") -> str:
    lead = f"{by}, " if by else ""
    return f"""
WITH {q.current_costs(2023)},
area AS (SELECT {lead}rndrng_prvdr_state_abrvtn AS state, {q.area_type()} AS area_type,
         CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS cost
         FROM cur WHERE rndrng_prvdr_ruca IS NOT NULL AND rndrng_prvdr_ruca BETWEEN 1 AND 10
         GROUP BY ALL),
piv AS (SELECT {lead}state, MAX(CASE WHEN area_type = 'rural' THEN cost END) AS rural_cost,
               MAX(CASE WHEN area_type = 'urban' THEN cost END) AS urban_cost
        FROM area WHERE area_type IN ('rural', 'urban') GROUP BY ALL)
SELECT {lead}state, rural_cost, urban_cost, CAST(rural_cost - urban_cost AS DECIMAL(20,2)) AS cost_difference,
       CAST({q.ratio('(rural_cost - urban_cost) * 100', 'urban_cost', 1)} AS DECIMAL(20,1)) AS rural_premium_pct
FROM piv WHERE rural_cost > urban_cost
ORDER BY rural_premium_pct DESC NULLS FIRST, {lead}state
"""


RURAL_PREMIUM_SQL = rural_premium_sql()


def cost_vs_vulnerability(costs: DataFrame, community: DataFrame, year: int = DEFAULT_YEAR,
                          resolved: bool = False) -> DataFrame:
    """Weighted payment over all conditions beside weighted vulnerability and its band."""
    cost = cost_rollup(cost_rows(costs, year=year, resolved=resolved), ["state"])
    comm = _community_by_state(community, 2)
    return (
        cost.join(comm, "state", "inner")
        .select("state", "avg_payment", "avg_vulnerability",
                vulnerability_category("avg_vulnerability").alias("vulnerability_category"))
        .orderBy(F.desc_nulls_first("avg_payment"), "state")
    )


_COST_ALL_SQL = f"""{q.current_costs(2023)},
cost AS (SELECT rndrng_prvdr_state_abrvtn AS state, {q.cost_measures()} FROM cur GROUP BY 1)"""

_COMM_SQL = f"""{q.community_clean()},
comm AS (SELECT st_abbr AS state, CAST(SUM(e_totpop) AS BIGINT) AS total_population,
       {q.community_measures(2, 'DECIMAL(10,2)')} FROM com GROUP BY 1)"""

_QUAL_SQL = f"""{q.release_ratings()},
qual AS (SELECT state, CAST(COUNT(facility_id) AS BIGINT) AS num_rated_hospitals,
         CAST({q.ratio('SUM(overall_rating)', 'COUNT(overall_rating)', 2)} AS DECIMAL(10,2)) AS avg_quality_rating
         FROM rat GROUP BY 1)"""

COST_VS_VULNERABILITY_SQL = f"""
WITH {_COST_ALL_SQL}, {_COMM_SQL}
SELECT c.state, avg_payment, avg_vulnerability, {q.vulnerability_band('avg_vulnerability')} AS vulnerability_category
FROM cost c JOIN comm m ON c.state = m.state
ORDER BY avg_payment DESC NULLS FIRST, c.state
"""


def vulnerability_vs_quality(community: DataFrame, quality: DataFrame, release=None) -> DataFrame:
    """Weighted vulnerability beside mean star rating per state, each with its band."""
    comm = _community_by_state(community, 2)
    return (
        comm.join(_quality_by_state(quality, release), "state", "inner")
        .select("state", "total_population", "avg_vulnerability", "avg_quality_rating",
                vulnerability_category("avg_vulnerability").alias("vulnerability_category"),
                quality_category("avg_quality_rating").alias("quality_category"))
        .orderBy(F.desc_nulls_first("avg_vulnerability"), "state")
    )


VULNERABILITY_VS_QUALITY_SQL = f"""
WITH {_COMM_SQL}, {_QUAL_SQL}
SELECT m.state, total_population, avg_vulnerability, avg_quality_rating,
       {q.vulnerability_band('avg_vulnerability')} AS vulnerability_category,
       {q.quality_band('avg_quality_rating')} AS quality_category
FROM comm m JOIN qual r ON m.state = r.state
ORDER BY avg_vulnerability DESC NULLS FIRST, m.state
"""


def cost_vs_quality(costs: DataFrame, quality: DataFrame, year: int = DEFAULT_YEAR, release=None,
                    resolved: bool = False) -> DataFrame:
    """Weighted payment over all conditions beside mean star rating and its band."""
    cost = cost_rollup(cost_rows(costs, year=year, resolved=resolved), ["state"])
    return (
        cost.join(_quality_by_state(quality, release), "state", "inner")
        .select("state", "avg_payment", "avg_quality_rating",
                quality_category("avg_quality_rating").alias("quality_category"))
        .orderBy(F.desc_nulls_first("avg_payment"), "state")
    )


COST_VS_QUALITY_SQL = f"""
WITH {_COST_ALL_SQL}, {_QUAL_SQL}
SELECT c.state, avg_payment, avg_quality_rating, {q.quality_band('avg_quality_rating')} AS quality_category
FROM cost c JOIN qual r ON c.state = r.state
ORDER BY avg_payment DESC NULLS FIRST, c.state
"""


def volume_efficiency(costs: DataFrame, year: int = DEFAULT_YEAR, resolved: bool = False) -> DataFrame:
    """Patients per hospital beside weighted payment per state, over all conditions."""
    cost = cost_rollup(cost_rows(costs, year=year, resolved=resolved), ["state"])
    return (
        cost.withColumn("patients_per_hospital",
                        decimal(ratio("total_patients", "num_hospitals", 0), 20, 0))
        .orderBy(F.desc_nulls_first("patients_per_hospital"), "state")
    )


VOLUME_EFFICIENCY_SQL = f"""
WITH {_COST_ALL_SQL}
SELECT state, total_patients, num_hospitals, avg_payment,
       CAST({q.ratio('total_patients', 'num_hospitals', 0)} AS DECIMAL(20,0)) AS patients_per_hospital
FROM cost ORDER BY patients_per_hospital DESC NULLS FIRST, state
"""
