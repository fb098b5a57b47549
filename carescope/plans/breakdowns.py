"""Breakdowns of current cost rows by condition, area, hospital, code list and region.

All of them resolve current rows of the chosen year first, aggregate to their grain, and only then
join small per-group results.  Ranks within a state or condition are windows over aggregated
rows; the per-hospital top-k uses ``row_number() <= k``, which Spark plans with a partial
group limit before the shuffle, so a hot state ships at most k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import area_type
from ..functions.cleaning import clean_state, is_numeric_rating
from ..functions.measures import decimal, gap_pct, ratio, share_pct, weighted_mean, weighted_sum
from ..operators.current import current_cost_rows, release_rows
from ..operators.ranking import rank_within_groups
from ..operators.rollups import cost_rollup
from . import sqltext as q
from .analyses import DEFAULT_CONDITION, DEFAULT_YEAR, cost_rows, rural_premium, rural_premium_sql

CCN = "rndrng_prvdr_ccn"
STATE = "rndrng_prvdr_state_abrvtn"


# ---------------------------------------------------------------------------------------------
# Per condition


def state_condition_ranking(costs: DataFrame, year: int = DEFAULT_YEAR, resolved: bool = False) -> DataFrame:
    """State cost ranking of every condition code at once, with the rank within its code."""
    rows = cost_rows(costs, ["drg_cd"], year=year, resolved=resolved)
    rolled = cost_rollup(rows, ["drg_cd", "state"])
    rank = F.dense_rank().over(Window.partitionBy("drg_cd").orderBy(F.desc_nulls_first("avg_payment")))
    return rolled.select("drg_cd", "state", "total_patients", "num_hospitals", "avg_payment",
                         rank.alias("cost_rank"))


STATE_CONDITION_RANKING_SQL = f"""
WITH {q.current_costs(2023)},
agg AS (SELECT drg_cd, rndrng_prvdr_state_abrvtn AS state, {q.cost_measures()} FROM cur GROUP BY 1, 2)
SELECT drg_cd, state, total_patients, num_hospitals, avg_payment,
       CAST(dense_rank() OVER (PARTITION BY drg_cd ORDER BY avg_payment DESC NULLS FIRST) AS INTEGER) AS cost_rank
FROM agg
"""


def extremes(df: DataFrame, keys: Sequence[str], label: str, metric: str) -> DataFrame:
    """Per ``keys``: smallest and largest non-NULL ``metric`` with its ``label``, ties to the
    alphabetically first label, and how many labels have a value.  One aggregate, no window."""
    valued = df.where(F.col(metric).isNotNull())
    low = F.min(F.struct(F.col(metric).alias("v"), F.col(label).alias("k")))
    high = F.min(F.struct((-F.col(metric)).alias("v"), F.col(label).alias("k")))
    out = valued.groupBy(*keys).agg(
        F.count(F.col(label)).alias("num_labels"), low.alias("_low"), high.alias("_high")
    )
    return out.select(
        *keys, "num_labels",
        F.col("_low.k").alias("min_key"), F.col("_low.v").alias("min_value"),
        F.col("_high.k").alias("max_key"), (-F.col("_high.v")).alias("max_value"),
    )


def condition_spread(costs: DataFrame, year: int = DEFAULT_YEAR, resolved: bool = False) -> DataFrame:
    """Cheapest and costliest state per condition code and the relative gap between them."""
    per_state = cost_rollup(cost_rows(costs, ["drg_cd"], year=year, resolved=resolved), ["drg_cd", "state"])
    ext = extremes(per_state, ["drg_cd"], "state", "avg_payment")
    return ext.select(
        "drg_cd", F.col("num_labels").alias("num_states"),
        F.col("min_key").alias("min_state"), decimal("min_value", 20, 2).alias("min_value"),
        F.col("max_key").alias("max_state"), decimal("max_value", 20, 2).alias("max_value"),
        decimal(gap_pct("max_value", "min_value", 1), 20, 1).alias("spread_pct"),
    )


CONDITION_SPREAD_SQL = f"""
WITH {q.current_costs(2023)},
agg AS (SELECT drg_cd, rndrng_prvdr_state_abrvtn AS state, {q.cost_measures()} FROM cur GROUP BY 1, 2),
v AS (SELECT * FROM agg WHERE avg_payment IS NOT NULL),
lo AS (SELECT drg_cd, state AS min_state, avg_payment AS min_value FROM v
       QUALIFY row_number() OVER (PARTITION BY drg_cd ORDER BY avg_payment ASC, state ASC) = 1),
hi AS (SELECT drg_cd, state AS max_state, avg_payment AS max_value FROM v
       QUALIFY row_number() OVER (PARTITION BY drg_cd ORDER BY avg_payment DESC, state ASC) = 1),
n AS (SELECT drg_cd, CAST(COUNT(*) AS BIGINT) AS num_states FROM v GROUP BY 1)
SELECT n.drg_cd, num_states, min_state, min_value, max_state, max_value,
       CAST({q.ratio('(max_value - min_value) * 100', 'min_value', 1)} AS DECIMAL(20,1)) AS spread_pct
FROM n JOIN lo USING (drg_cd) JOIN hi USING (drg_cd)
"""


def rural_premium_by_condition(costs: DataFrame, year: int = DEFAULT_YEAR, resolved: bool = False) -> DataFrame:
    """Rural against urban payment per state for each condition code separately."""
    return rural_premium(costs, year=year, resolved=resolved, by=["drg_cd"])


RURAL_PREMIUM_BY_CONDITION_SQL = rural_premium_sql("drg_cd")


def area_cost_by_state(costs: DataFrame, condition: str = DEFAULT_CONDITION, year: int = DEFAULT_YEAR,
                       resolved: bool = False) -> DataFrame:
    """The area-type cost breakdown of one condition in every state at once."""
    rows = cost_rows(costs, ["rndrng_prvdr_ruca"], year=year, condition=condition, resolved=resolved)
    rolled = cost_rollup(rows, ["state", area_type("rndrng_prvdr_ruca").alias("area_type")])
    return rolled.select("state", "area_type", "avg_payment", "total_patients", "num_hospitals")


AREA_COST_BY_STATE_SQL = f"""
WITH {q.current_costs(2023)}
SELECT rndrng_prvdr_state_abrvtn AS state, {q.area_type()} AS area_type,
       CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS avg_payment,
       CAST(SUM(tot_dschrgs) AS BIGINT) AS total_patients,
       CAST(COUNT(DISTINCT rndrng_prvdr_ccn) AS BIGINT) AS num_hospitals
FROM cur WHERE drg_desc = {q.quote(DEFAULT_CONDITION)} GROUP BY 1, 2
"""


def state_vs_national_gap(costs: DataFrame, condition: str = DEFAULT_CONDITION, year: int = DEFAULT_YEAR,
                          resolved: bool = False) -> DataFrame:
    """Each state's weighted payment for a condition against the national weighted payment.

    The national figure is summed from the per-state partial sums (at most one row per state),
    so the rows are read once and no join is needed.
    """
    rows = cost_rows(costs, year=year, condition=condition, resolved=resolved)
    sums = rows.groupBy("state").agg(
        weighted_sum("avg_tot_pymt_amt", "tot_dschrgs").alias("_vw"), F.sum("tot_dschrgs").alias("_w")
    )
    nation = Window.partitionBy()
    avg = decimal(ratio("_vw", "_w", 2), 20, 2)
    national = decimal(ratio(F.sum("_vw").over(nation), F.sum("_w").over(nation), 2), 20, 2)
    return (
        sums.select("state", avg.alias("avg_payment"), national.alias("national_payment"))
        .withColumn("gap_pct", decimal(gap_pct("avg_payment", "national_payment", 1), 20, 1))
    )


STATE_VS_NATIONAL_GAP_SQL = f"""
WITH {q.current_costs(2023)},
m AS (SELECT * FROM cur WHERE drg_desc = {q.quote(DEFAULT_CONDITION)}),
s AS (SELECT rndrng_prvdr_state_abrvtn AS state,
             CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS avg_payment
      FROM m GROUP BY 1),
n AS (SELECT CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS national_payment FROM m)
SELECT state, avg_payment, national_payment,
       CAST({q.ratio('(avg_payment - national_payment) * 100', 'national_payment', 1)} AS DECIMAL(20,1)) AS gap_pct
FROM s, n
"""


def payment_outliers(costs: DataFrame, factor: float = 2, resolved: bool = False) -> DataFrame:
    """Current rows paid more than ``factor`` times the national weighted mean of their condition
    code and year.  The test ``payment * sum(w) > factor * sum(v*w)`` is exact (no division);
    the per-(code, year) sums are a few hundred rows, which adaptive execution broadcasts."""
    cols = [STATE, "tot_dschrgs", "avg_tot_pymt_amt"]
    rows = current_cost_rows(costs, cols, resolved=resolved)
    national = rows.groupBy("drg_cd", "data_year").agg(
        weighted_sum("avg_tot_pymt_amt", "tot_dschrgs").alias("_vw"), F.sum("tot_dschrgs").alias("_w")
    )
    f = F.lit(factor).cast("decimal(20,6)")
    joined = rows.join(national, ["drg_cd", "data_year"], "inner")
    above = (F.col("_w") > 0) & F.col("avg_tot_pymt_amt").isNotNull() & (
        F.col("avg_tot_pymt_amt") * F.col("_w") > f * F.col("_vw")
    )
    return joined.where(above).select(
        CCN, "drg_cd", "data_year", F.col(STATE).alias("state"),
        F.col("avg_tot_pymt_amt").alias("payment"),
        decimal(ratio("_vw", "_w", 2), 20, 2).alias("national_mean"),
        decimal(ratio(F.col("avg_tot_pymt_amt") * F.col("_w"), "_vw", 2), 20, 2).alias("ratio"),
    )


PAYMENT_OUTLIERS_SQL = f"""
WITH {q.current_costs(None)},
nat AS (SELECT drg_cd, data_year, SUM(avg_tot_pymt_amt * tot_dschrgs) AS vw, SUM(tot_dschrgs) AS w
        FROM cur GROUP BY 1, 2)
SELECT rndrng_prvdr_ccn, drg_cd, data_year, rndrng_prvdr_state_abrvtn AS state, avg_tot_pymt_amt AS payment,
       CAST({q.ratio('vw', 'w', 2)} AS DECIMAL(20,2)) AS national_mean,
       CAST({q.ratio('avg_tot_pymt_amt * w', 'vw', 2)} AS DECIMAL(20,2)) AS ratio
FROM cur JOIN nat USING (drg_cd, data_year)
WHERE w > 0 AND avg_tot_pymt_amt IS NOT NULL AND avg_tot_pymt_amt * w > 2 * vw
"""


def condition_prevalence_by_code(costs: DataFrame, drg_codes: DataFrame, resolved: bool = False) -> DataFrame:
    """Hospitals and patients per condition code and year, named from the code list.

    Current rows name a hospital once per code and year, so counting them counts the hospitals."""
    rows = current_cost_rows(costs, ["tot_dschrgs"], resolved=resolved)
    agg = rows.groupBy("drg_cd", "data_year").agg(
        F.count(CCN).alias("num_hospitals"), F.sum("tot_dschrgs").alias("total_patients")
    )
    names = drg_codes.select("drg_cd", F.col("drg_desc").alias("condition_name"))
    return agg.join(names, "drg_cd", "left").select(
        "drg_cd", "data_year", "condition_name", "num_hospitals", "total_patients"
    )


CONDITION_PREVALENCE_BY_CODE_SQL = f"""
WITH {q.current_costs(None)}
SELECT c.drg_cd, data_year, d.drg_desc AS condition_name,
       CAST(COUNT(DISTINCT rndrng_prvdr_ccn) AS BIGINT) AS num_hospitals,
       CAST(SUM(tot_dschrgs) AS BIGINT) AS total_patients
FROM cur c LEFT JOIN drg_codes d ON c.drg_cd = d.drg_cd GROUP BY 1, 2, 3
"""


def body_system_costs(costs: DataFrame, drg_codes: DataFrame, resolved: bool = False) -> DataFrame:
    """Weighted payment, patients, hospitals and codes per body-system group, type and year.

    The codes of a group are gathered as a set, which the code list bounds; a second distinct count would
    copy every row before the shuffle.
    """
    rows = current_cost_rows(costs, ["tot_dschrgs", "avg_tot_pymt_amt"], resolved=resolved)
    groups = drg_codes.select("drg_cd", "mdc_cd", "drg_type")
    joined = rows.join(groups, "drg_cd", "inner")
    return joined.groupBy("data_year", "mdc_cd", "drg_type").agg(
        F.sum("tot_dschrgs").alias("total_patients"),
        F.count_distinct(CCN).alias("num_hospitals"),
        F.size(F.collect_set("drg_cd")).cast("bigint").alias("num_conditions"),
        decimal(weighted_mean("avg_tot_pymt_amt", "tot_dschrgs", 2), 20, 2).alias("avg_payment"),
    )


BODY_SYSTEM_COSTS_SQL = f"""
WITH {q.current_costs(None)}
SELECT data_year, mdc_cd, drg_type, CAST(SUM(tot_dschrgs) AS BIGINT) AS total_patients,
       CAST(COUNT(DISTINCT rndrng_prvdr_ccn) AS BIGINT) AS num_hospitals,
       CAST(COUNT(DISTINCT c.drg_cd) AS BIGINT) AS num_conditions,
       CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS avg_payment
FROM cur c JOIN drg_codes d ON c.drg_cd = d.drg_cd GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------------------------------------
# Per state and year


def charge_to_payment_by_state(costs: DataFrame, resolved: bool = False) -> DataFrame:
    """Billed charges against payments per state and year, over rows with all three values."""
    rows = current_cost_rows(costs, [STATE, "tot_dschrgs", "avg_submtd_cvrd_chrg", "avg_tot_pymt_amt"],
                             resolved=resolved)
    counted = rows.where(
        F.col("tot_dschrgs").isNotNull() & F.col("avg_submtd_cvrd_chrg").isNotNull()
        & F.col("avg_tot_pymt_amt").isNotNull()
    )
    agg = counted.groupBy(F.col(STATE).alias("state"), "data_year").agg(
        F.sum("tot_dschrgs").alias("total_patients"),
        decimal(weighted_sum("avg_submtd_cvrd_chrg", "tot_dschrgs"), 38, 2).alias("total_charges"),
        decimal(weighted_sum("avg_tot_pymt_amt", "tot_dschrgs"), 38, 2).alias("total_payments"),
    )
    return agg.withColumn("charge_ratio", decimal(ratio("total_charges", "total_payments", 2), 20, 2))


CHARGE_TO_PAYMENT_BY_STATE_SQL = f"""
WITH {q.current_costs(None)}
SELECT state, data_year, total_patients, total_charges, total_payments,
       CAST({q.ratio('total_charges', 'total_payments', 2)} AS DECIMAL(20,2)) AS charge_ratio
FROM (SELECT rndrng_prvdr_state_abrvtn AS state, data_year, CAST(SUM(tot_dschrgs) AS BIGINT) AS total_patients,
             CAST(SUM(avg_submtd_cvrd_chrg * tot_dschrgs) AS DECIMAL(38,2)) AS total_charges,
             CAST(SUM(avg_tot_pymt_amt * tot_dschrgs) AS DECIMAL(38,2)) AS total_payments
      FROM cur WHERE tot_dschrgs IS NOT NULL AND avg_submtd_cvrd_chrg IS NOT NULL AND avg_tot_pymt_amt IS NOT NULL
      GROUP BY 1, 2) t
"""


def program_share_by_state(costs: DataFrame, resolved: bool = False) -> DataFrame:
    """Share of payments borne by the insurance program, and what others pay per patient."""
    rows = current_cost_rows(costs, [STATE, "tot_dschrgs", "avg_mdcr_pymt_amt", "avg_tot_pymt_amt"],
                             resolved=resolved)
    counted = rows.where(
        F.col("tot_dschrgs").isNotNull() & F.col("avg_mdcr_pymt_amt").isNotNull()
        & F.col("avg_tot_pymt_amt").isNotNull()
    )
    agg = counted.groupBy(F.col(STATE).alias("state"), "data_year").agg(
        F.sum("tot_dschrgs").alias("total_patients"),
        decimal(weighted_sum("avg_mdcr_pymt_amt", "tot_dschrgs"), 38, 2).alias("program_paid"),
        decimal(weighted_sum("avg_tot_pymt_amt", "tot_dschrgs"), 38, 2).alias("total_paid"),
    )
    return agg.select(
        "state", "data_year", "total_patients", "program_paid", "total_paid",
        decimal(share_pct("program_paid", "total_paid", 1), 20, 1).alias("program_share_pct"),
        decimal(ratio(F.col("total_paid") - F.col("program_paid"), "total_patients", 2), 20, 2)
        .alias("other_paid_per_patient"),
    )


PROGRAM_SHARE_BY_STATE_SQL = f"""
WITH {q.current_costs(None)}
SELECT state, data_year, total_patients, program_paid, total_paid,
       CAST({q.ratio('program_paid * 100', 'total_paid', 1)} AS DECIMAL(20,1)) AS program_share_pct,
       CAST({q.ratio('total_paid - program_paid', 'total_patients', 2)} AS DECIMAL(20,2)) AS other_paid_per_patient
FROM (SELECT rndrng_prvdr_state_abrvtn AS state, data_year, CAST(SUM(tot_dschrgs) AS BIGINT) AS total_patients,
             CAST(SUM(avg_mdcr_pymt_amt * tot_dschrgs) AS DECIMAL(38,2)) AS program_paid,
             CAST(SUM(avg_tot_pymt_amt * tot_dschrgs) AS DECIMAL(38,2)) AS total_paid
      FROM cur WHERE tot_dschrgs IS NOT NULL AND avg_mdcr_pymt_amt IS NOT NULL AND avg_tot_pymt_amt IS NOT NULL
      GROUP BY 1, 2) t
"""


def yearly_state_cost_trend(costs: DataFrame, code: str | None = None, resolved: bool = False) -> DataFrame:
    """Weighted payment per state and year over all releases, with the change from the year
    before.  The previous year is looked up on the per-state rollup (a few rows per state)."""
    rows = current_cost_rows(costs, [STATE, "tot_dschrgs", "avg_tot_pymt_amt"], resolved=resolved)
    if code is not None:
        rows = rows.where(F.col("drg_cd") == F.lit(code))
    agg = rows.groupBy(F.col(STATE).alias("state"), "data_year").agg(
        F.sum("tot_dschrgs").alias("total_patients"),
        decimal(weighted_mean("avg_tot_pymt_amt", "tot_dschrgs", 2), 20, 2).alias("avg_payment"),
    )
    w = Window.partitionBy("state").orderBy("data_year")
    prev = F.when(F.lag("data_year").over(w) == F.col("data_year") - 1, F.lag("avg_payment").over(w))
    return agg.withColumn("change_pct", decimal(gap_pct("avg_payment", prev, 1), 20, 1))


YEARLY_STATE_COST_TREND_SQL = f"""
WITH {q.current_costs(None)},
agg AS (SELECT rndrng_prvdr_state_abrvtn AS state, data_year, CAST(SUM(tot_dschrgs) AS BIGINT) AS total_patients,
               CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS avg_payment
        FROM cur GROUP BY 1, 2)
SELECT a.state, a.data_year, a.total_patients, a.avg_payment,
       CAST({q.ratio('(a.avg_payment - p.avg_payment) * 100', 'p.avg_payment', 1)} AS DECIMAL(20,1)) AS change_pct
FROM agg a LEFT JOIN agg p ON a.state IS NOT DISTINCT FROM p.state AND p.data_year = a.data_year - 1
"""


def regional_cost_rollup(costs: DataFrame, state_codes: DataFrame, year: int = DEFAULT_YEAR,
                         code: str | None = None, resolved: bool = False) -> DataFrame:
    """Weighted payment with state, division, region and national subtotals in one result.

    The rows are summed per hospital first, so ``ROLLUP`` copies only hospitals for its four levels.
    """
    if code is not None:
        costs = costs.where(F.col("drg_cd") == F.lit(code))
    hospitals = cost_rows(costs, year=year, resolved=resolved).groupBy("state", CCN).agg(
        F.sum("tot_dschrgs").alias("patients"), weighted_sum("avg_tot_pymt_amt", "tot_dschrgs").alias("paid")
    )
    regions = state_codes.select(F.col("state_abbr").alias("state"), "census_region", "census_division")
    level = (
        F.when(F.grouping_id() == 0, "state").when(F.grouping_id() == 1, "division")
        .when(F.grouping_id() == 3, "region").otherwise("national")
    )
    return (
        hospitals.join(regions, "state", "inner")
        .rollup("census_region", "census_division", "state")
        .agg(
            level.alias("level"),
            F.sum("patients").alias("total_patients"),
            F.count_distinct(CCN).alias("num_hospitals"),
            decimal(ratio(F.sum("paid"), F.sum("patients"), 2), 20, 2).alias("avg_payment"),
        )
        .select("level", "census_region", "census_division", "state", "total_patients", "num_hospitals",
                "avg_payment")
    )


REGIONAL_COST_ROLLUP_SQL = f"""
WITH {q.current_costs(2023)},
j AS (SELECT s.census_region, s.census_division, c.rndrng_prvdr_state_abrvtn AS state, c.*
      FROM cur c JOIN state_codes s ON c.rndrng_prvdr_state_abrvtn = s.state_abbr)
SELECT CASE GROUPING(census_region, census_division, state) WHEN 0 THEN 'state' WHEN 1 THEN 'division'
            WHEN 3 THEN 'region' ELSE 'national' END AS level,
       census_region, census_division, state, {q.cost_measures()}
FROM j GROUP BY ROLLUP (census_region, census_division, state)
"""


# ---------------------------------------------------------------------------------------------
# Per hospital


def hospital_volume_top_k(costs: DataFrame, k: int = 5, year: int = DEFAULT_YEAR,
                          resolved: bool = False) -> DataFrame:
    """The ``k`` hospitals with most patients in each state, ties to the smaller id."""
    rows = current_cost_rows(costs, [STATE, "tot_dschrgs"], year=year, resolved=resolved)
    per_hospital = rows.groupBy(F.col(CCN).alias("ccn")).agg(
        F.max(STATE).alias("state"), F.sum("tot_dschrgs").alias("total_patients")
    ).where(F.col("total_patients").isNotNull())
    rank = F.row_number().over(Window.partitionBy("state").orderBy(F.desc("total_patients"), "ccn"))
    return (
        per_hospital.withColumn("volume_rank", rank)
        .where(F.col("volume_rank") <= k)
        .select("state", "volume_rank", "ccn", "total_patients")
    )


HOSPITAL_VOLUME_TOP_K_SQL = f"""
WITH {q.current_costs(2023)},
h AS (SELECT rndrng_prvdr_ccn AS ccn, max(rndrng_prvdr_state_abrvtn) AS state,
             CAST(SUM(tot_dschrgs) AS BIGINT) AS total_patients FROM cur GROUP BY 1)
SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY total_patients DESC, ccn) AS INTEGER) AS volume_rank,
       ccn, total_patients
FROM h WHERE total_patients IS NOT NULL
QUALIFY volume_rank <= 5
"""


def hospital_payment_rank_in_state(costs: DataFrame, code: str = "001", year: int = DEFAULT_YEAR,
                                   resolved: bool = False) -> DataFrame:
    """Each hospital's payment for one condition code ranked among the hospitals of its state."""
    rows = current_cost_rows(costs, [STATE, "avg_tot_pymt_amt"], year=year, resolved=resolved)
    rows = rows.where((F.col("drg_cd") == F.lit(code)) & F.col("avg_tot_pymt_amt").isNotNull())
    out = rows.select(CCN, F.col(STATE).alias("state"), F.col("avg_tot_pymt_amt").alias("payment"))
    ranked = rank_within_groups(out, ["state"], "payment")
    pct = F.when(F.col("n_in_state") == 1, F.lit(0.0)).otherwise(
        (F.col("payment_rank") - 1).cast("double") / (F.col("n_in_state") - 1).cast("double")
    )
    return ranked.select(
        CCN, "state", "payment", F.col("group_rows").alias("n_in_state"),
        F.col("value_rank").cast("int").alias("payment_rank"),
    ).withColumn("pct_rank", pct)


HOSPITAL_PAYMENT_RANK_IN_STATE_SQL = f"""
WITH {q.current_costs(2023)},
r AS (SELECT rndrng_prvdr_ccn, rndrng_prvdr_state_abrvtn AS state, avg_tot_pymt_amt AS payment
      FROM cur WHERE drg_cd = '001' AND avg_tot_pymt_amt IS NOT NULL)
SELECT rndrng_prvdr_ccn, state, payment,
       CAST(COUNT(*) OVER (PARTITION BY state) AS BIGINT) AS n_in_state,
       CAST(rank() OVER (PARTITION BY state ORDER BY payment DESC) AS INTEGER) AS payment_rank,
       CASE WHEN COUNT(*) OVER (PARTITION BY state) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY state ORDER BY payment DESC) - 1)::DOUBLE
                 / (COUNT(*) OVER (PARTITION BY state) - 1) END AS pct_rank
FROM r
"""


def area_mix_by_state(costs: DataFrame, year: int = DEFAULT_YEAR, resolved: bool = False) -> DataFrame:
    """Distinct hospitals of each state per area type, and their share of the state's hospitals."""
    rows = current_cost_rows(costs, [STATE, "rndrng_prvdr_ruca"], year=year, resolved=resolved)
    pairs = rows.select(
        F.col(STATE).alias("state"), area_type("rndrng_prvdr_ruca").alias("area_type"), CCN
    ).distinct()
    per_area = pairs.groupBy("state", "area_type").agg(F.count(F.lit(1)).alias("num_hospitals"))
    per_state = pairs.groupBy(F.col("state").alias("_state")).agg(F.count_distinct(CCN).alias("_all"))
    joined = per_area.join(per_state, per_area["state"].eqNullSafe(per_state["_state"]), "inner")
    return joined.select(
        "state", "area_type", "num_hospitals",
        decimal(share_pct("num_hospitals", "_all", 1), 20, 1).alias("share_pct"),
    )


AREA_MIX_BY_STATE_SQL = f"""
WITH {q.current_costs(2023)},
p AS (SELECT DISTINCT rndrng_prvdr_state_abrvtn AS state, {q.area_type()} AS area_type, rndrng_prvdr_ccn FROM cur),
a AS (SELECT state, area_type, CAST(COUNT(*) AS BIGINT) AS num_hospitals FROM p GROUP BY 1, 2),
s AS (SELECT state, COUNT(DISTINCT rndrng_prvdr_ccn) AS n FROM p GROUP BY 1)
SELECT a.state, area_type, num_hospitals,
       CAST({q.ratio('num_hospitals * 100', 'n', 1)} AS DECIMAL(20,1)) AS share_pct
FROM a JOIN s ON a.state IS NOT DISTINCT FROM s.state
"""


def hospital_cost_quality(costs: DataFrame, quality: DataFrame, year: int = DEFAULT_YEAR, release=None,
                          resolved: bool = False) -> DataFrame:
    """Per hospital: weighted payment over its conditions beside its own star rating, where the
    rated facility id equals the cost hospital id."""
    rows = current_cost_rows(costs, [STATE, "tot_dschrgs", "avg_tot_pymt_amt"], year=year, resolved=resolved)
    per_hospital = rows.groupBy(F.col(CCN).alias("ccn")).agg(
        F.max(STATE).alias("state"),
        F.count("drg_cd").alias("num_conditions"),
        F.sum("tot_dschrgs").alias("total_patients"),
        decimal(weighted_mean("avg_tot_pymt_amt", "tot_dschrgs", 2), 20, 2).alias("avg_payment"),
    )
    ratings = (
        release_rows(quality, release)
        .select(F.col("facility_id").alias("ccn"), "overall_rating")
        .groupBy("ccn").agg(F.max("overall_rating").alias("overall_rating"))
    )
    return per_hospital.join(ratings, "ccn", "left")


HOSPITAL_COST_QUALITY_SQL = f"""
WITH {q.current_costs(2023)}, {q.release_ratings()},
h AS (SELECT rndrng_prvdr_ccn AS ccn, max(rndrng_prvdr_state_abrvtn) AS state,
             CAST(COUNT(DISTINCT drg_cd) AS BIGINT) AS num_conditions,
             CAST(SUM(tot_dschrgs) AS BIGINT) AS total_patients,
             CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS avg_payment
      FROM cur GROUP BY 1),
r AS (SELECT facility_id, max(overall_rating) AS overall_rating FROM rat GROUP BY 1)
SELECT ccn, state, num_conditions, total_patients, avg_payment, r.overall_rating
FROM h LEFT JOIN r ON h.ccn = r.facility_id
"""


def facility_link(costs: DataFrame, quality: DataFrame, release=None) -> DataFrame:
    """Link each rated facility to a cost hospital: by id, else by the single hospital with the
    same normalised name and postal code, else none.  Both sides are reduced to distinct
    (id) and (name, zip) keys before the joins."""
    from ..functions.cleaning import normalize_name

    facilities = release_rows(quality, release).select(
        "facility_id", normalize_name("facility_name").alias("_name"), F.col("zip_code").alias("_zip")
    ).distinct()
    ids = costs.select(F.col(CCN).alias("facility_id")).distinct().withColumn("_id_match", F.lit(True))
    names = (
        costs.select(CCN, normalize_name("rndrng_prvdr_org_name").alias("_name"),
                     F.col("rndrng_prvdr_zip5").alias("_zip"))
        .distinct()
        .groupBy("_name", "_zip")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(CCN).alias("_ccn"))
    )
    linked = facilities.join(ids, "facility_id", "left").join(names, ["_name", "_zip"], "left")
    ccn = F.when(F.col("_id_match"), F.col("facility_id")).when(F.col("_n") == 1, F.col("_ccn"))
    kind = F.when(F.col("_id_match"), "id").when(F.col("_n") == 1, "name_zip").otherwise("none")
    per_facility = linked.select("facility_id", ccn.alias("ccn"), kind.alias("match_type"))
    # A facility listed twice in one release under two names keeps its best link.
    order = F.when(F.col("match_type") == "id", 0).when(F.col("match_type") == "name_zip", 1).otherwise(2)
    best = per_facility.groupBy("facility_id").agg(F.min(F.struct(order.alias("o"), "ccn", "match_type")).alias("b"))
    return best.select("facility_id", F.col("b.ccn").alias("ccn"), F.col("b.match_type").alias("match_type"))


FACILITY_LINK_SQL = f"""
WITH {q.release_ratings()},
f AS (SELECT DISTINCT facility_id, regexp_replace(upper(trim(facility_name)), ' +', ' ', 'g') AS nm, zip_code AS zp FROM rat),
ids AS (SELECT DISTINCT rndrng_prvdr_ccn AS id FROM hospital_costs),
nz AS (SELECT nm, zp, COUNT(*) AS n, min(rndrng_prvdr_ccn) AS ccn FROM
         (SELECT DISTINCT rndrng_prvdr_ccn, regexp_replace(upper(trim(rndrng_prvdr_org_name)), ' +', ' ', 'g') AS nm,
                 rndrng_prvdr_zip5 AS zp FROM hospital_costs) t GROUP BY 1, 2),
l AS (SELECT facility_id,
             CASE WHEN ids.id IS NOT NULL THEN facility_id WHEN nz.n = 1 THEN nz.ccn END AS ccn,
             CASE WHEN ids.id IS NOT NULL THEN 'id' WHEN nz.n = 1 THEN 'name_zip' ELSE 'none' END AS match_type
      FROM f LEFT JOIN ids ON f.facility_id = ids.id LEFT JOIN nz ON f.nm = nz.nm AND f.zp = nz.zp)
SELECT facility_id, ccn, match_type FROM l
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY CASE match_type WHEN 'id' THEN 0 WHEN 'name_zip' THEN 1 ELSE 2 END, ccn) = 1
"""


# ---------------------------------------------------------------------------------------------
# Ratings


def rating_distribution(quality: DataFrame, release=None) -> DataFrame:
    """Distinct facilities at each star level per state in one release, with their share."""
    rows = release_rows(quality, release).select("state", "overall_rating", "facility_id")
    per_level = rows.groupBy("state", F.col("overall_rating").alias("rating")).agg(
        F.count_distinct("facility_id").alias("facilities")
    )
    per_state = rows.groupBy("state").agg(F.count_distinct("facility_id").alias("_all"))
    return per_level.join(per_state, "state", "inner").select(
        "state", "rating", "facilities", decimal(share_pct("facilities", "_all", 1), 20, 1).alias("share_pct")
    )


RATING_DISTRIBUTION_SQL = f"""
WITH {q.release_ratings()},
a AS (SELECT state, overall_rating AS rating, CAST(COUNT(DISTINCT facility_id) AS BIGINT) AS facilities FROM rat GROUP BY 1, 2),
s AS (SELECT state, COUNT(DISTINCT facility_id) AS n FROM rat GROUP BY 1)
SELECT a.state, rating, facilities, CAST({q.ratio('facilities * 100', 'n', 1)} AS DECIMAL(20,1)) AS share_pct
FROM a JOIN s ON a.state = s.state
"""


def rating_gap_reasons(quality: DataFrame) -> DataFrame:
    """Unrated facilities per release and footnote, with their share of the release."""
    rows = quality.select(
        "release_date", "facility_id", "hospital_overall_rating_footnote",
        is_numeric_rating("hospital_overall_rating").alias("_rated"),
    )
    unrated = rows.where(~F.col("_rated")).groupBy(
        "release_date", F.col("hospital_overall_rating_footnote").alias("footnote")
    ).agg(F.count_distinct("facility_id").alias("num_facilities"))
    totals = rows.groupBy("release_date").agg(F.count_distinct("facility_id").alias("_all"))
    return unrated.join(totals, "release_date", "inner").select(
        "release_date", "footnote", "num_facilities",
        decimal(share_pct("num_facilities", "_all", 1), 10, 1).alias("share_pct"),
    )


RATING_GAP_REASONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM hospital_quality),
u AS (SELECT release_date, hospital_overall_rating_footnote AS footnote,
             CAST(COUNT(DISTINCT facility_id) AS BIGINT) AS num_facilities
      FROM d WHERE hospital_overall_rating IS NULL OR trim(hospital_overall_rating) NOT IN ('1','2','3','4','5')
      GROUP BY 1, 2),
t AS (SELECT release_date, COUNT(DISTINCT facility_id) AS n FROM d GROUP BY 1)
SELECT u.release_date, footnote, num_facilities,
       CAST({q.ratio('num_facilities * 100', 'n', 1)} AS DECIMAL(10,1)) AS share_pct
FROM u JOIN t ON u.release_date = t.release_date
"""


# ---------------------------------------------------------------------------------------------
# Release history


def condition_name_variants(costs: DataFrame) -> DataFrame:
    """Every spelling of each condition code across releases, with its years and row count."""
    pairs = costs.groupBy("drg_cd", "drg_desc").agg(
        F.min("data_year").alias("first_year"), F.max("data_year").alias("last_year"),
        F.count(F.lit(1)).alias("rows"),
    )
    return pairs.withColumn("num_spellings", F.count("drg_desc").over(Window.partitionBy("drg_cd")))


CONDITION_NAME_VARIANTS_SQL = """
SELECT drg_cd, drg_desc, first_year, last_year, rows,
       CAST(COUNT(drg_desc) OVER (PARTITION BY drg_cd) AS BIGINT) AS num_spellings
FROM (SELECT drg_cd, drg_desc, min(data_year) AS first_year, max(data_year) AS last_year,
             CAST(COUNT(*) AS BIGINT) AS rows FROM hospital_costs GROUP BY 1, 2) t
"""


def _versions(costs: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per cost key: the first and the current version of ``cols``, and whether they differ in
    file (rows equal in key and file are copies).  One aggregate with map-side combine."""
    order = F.struct("received_at", "source_file")
    value = F.struct(*cols)
    return costs.groupBy("rndrng_prvdr_ccn", "drg_cd", "data_year").agg(
        F.min_by(value, order).alias("first"),
        F.max_by(value, order).alias("current"),
        (F.min("source_file") < F.max("source_file")).alias("restated"),
    )


def restated_rows(costs: DataFrame) -> DataFrame:
    """Each cost key changed by a later release: old and new payment, discharges and file."""
    v = _versions(costs, ["avg_tot_pymt_amt", "tot_dschrgs", "source_file"]).where("restated")
    return v.select(
        "rndrng_prvdr_ccn", "drg_cd", "data_year",
        F.col("first.avg_tot_pymt_amt").alias("old_payment"), F.col("current.avg_tot_pymt_amt").alias("new_payment"),
        F.col("first.tot_dschrgs").alias("old_discharges"), F.col("current.tot_dschrgs").alias("new_discharges"),
        F.col("first.source_file").alias("old_file"), F.col("current.source_file").alias("new_file"),
    )


RESTATED_ROWS_SQL = f"""
WITH {q.current_costs(None)}, {q.first_costs(None)},
k AS (SELECT rndrng_prvdr_ccn, drg_cd, data_year FROM (SELECT DISTINCT * FROM hospital_costs) d
      GROUP BY 1, 2, 3 HAVING COUNT(*) > 1)
SELECT k.rndrng_prvdr_ccn, k.drg_cd, k.data_year, f.avg_tot_pymt_amt AS old_payment, c.avg_tot_pymt_amt AS new_payment,
       f.tot_dschrgs AS old_discharges, c.tot_dschrgs AS new_discharges, f.source_file AS old_file, c.source_file AS new_file
FROM k JOIN fst f USING (rndrng_prvdr_ccn, drg_cd, data_year) JOIN cur c USING (rndrng_prvdr_ccn, drg_cd, data_year)
"""


def restatement_impact(costs: DataFrame) -> DataFrame:
    """How restatements move each state's weighted payment per year: first-release rows against
    current rows.  Both versions come out of one aggregate and are stacked, so one more
    aggregate computes both means without a join."""
    v = _versions(costs, [STATE, "avg_tot_pymt_amt", "tot_dschrgs"])
    stacked = v.select("data_year", F.inline(F.array(
        F.struct(F.lit(True).alias("is_first"), F.col("first").alias("r")),
        F.struct(F.lit(False).alias("is_first"), F.col("current").alias("r")),
    ))).select("data_year", "is_first", "r.*")

    def mean_of(flag: bool):
        pick = F.col("is_first") == F.lit(flag)
        return decimal(ratio(F.sum(F.when(pick, F.col("avg_tot_pymt_amt") * F.col("tot_dschrgs"))),
                             F.sum(F.when(pick, F.col("tot_dschrgs"))), 2), 20, 2)

    agg = stacked.groupBy(F.col(STATE).alias("state"), "data_year").agg(
        mean_of(True).alias("first_payment"), mean_of(False).alias("current_payment")
    )
    return agg.withColumn("difference", decimal(F.col("current_payment") - F.col("first_payment"), 20, 2))


RESTATEMENT_IMPACT_SQL = f"""
WITH {q.current_costs(None)}, {q.first_costs(None)},
a AS (SELECT rndrng_prvdr_state_abrvtn AS state, data_year,
             CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS p FROM fst GROUP BY 1, 2),
b AS (SELECT rndrng_prvdr_state_abrvtn AS state, data_year,
             CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS p FROM cur GROUP BY 1, 2)
SELECT coalesce(a.state, b.state) AS state, coalesce(a.data_year, b.data_year) AS data_year,
       a.p AS first_payment, b.p AS current_payment, CAST(b.p - a.p AS DECIMAL(20,2)) AS difference
FROM a FULL JOIN b ON a.state IS NOT DISTINCT FROM b.state AND a.data_year = b.data_year
"""


def hospital_yearly_change(costs: DataFrame, resolved: bool = False) -> DataFrame:
    """Per hospital and condition code, the change from the previous year the pair appears in.
    The window partitions by (hospital, code): at most one row per service year each."""
    rows = current_cost_rows(costs, ["avg_tot_pymt_amt", "tot_dschrgs"], resolved=resolved)
    w = Window.partitionBy(CCN, "drg_cd").orderBy("data_year")
    out = rows.select(
        CCN, "drg_cd", "data_year",
        F.lag("data_year").over(w).alias("prev_year"),
        F.col("avg_tot_pymt_amt").alias("payment"),
        F.lag("avg_tot_pymt_amt").over(w).alias("prev_payment"),
        F.col("tot_dschrgs").alias("discharges"),
        F.lag("tot_dschrgs").over(w).alias("prev_discharges"),
    ).where(F.col("prev_year").isNotNull())
    return out.select(
        CCN, "drg_cd", "data_year", "prev_year", "payment", "prev_payment",
        decimal(F.col("payment") - F.col("prev_payment"), 13, 2).alias("payment_change"),
        decimal(gap_pct("payment", "prev_payment", 1), 20, 1).alias("pct_change"),
        "discharges", "prev_discharges",
    )


HOSPITAL_YEARLY_CHANGE_SQL = f"""
WITH {q.current_costs(None)},
l AS (SELECT rndrng_prvdr_ccn, drg_cd, data_year,
             lag(data_year) OVER w AS prev_year, avg_tot_pymt_amt AS payment,
             lag(avg_tot_pymt_amt) OVER w AS prev_payment, tot_dschrgs AS discharges,
             lag(tot_dschrgs) OVER w AS prev_discharges
      FROM cur WINDOW w AS (PARTITION BY rndrng_prvdr_ccn, drg_cd ORDER BY data_year))
SELECT rndrng_prvdr_ccn, drg_cd, data_year, prev_year, payment, prev_payment,
       CAST(payment - prev_payment AS DECIMAL(13,2)) AS payment_change,
       CAST({q.ratio('(payment - prev_payment) * 100', 'prev_payment', 1)} AS DECIMAL(20,1)) AS pct_change,
       discharges, prev_discharges
FROM l WHERE prev_year IS NOT NULL
"""


def cost_slice(costs: DataFrame, grain: Sequence[str] = ("state", "drg_cd"), states: Sequence[str] | None = None,
               conditions: Sequence[str] | None = None, codes: Sequence[str] | None = None,
               year: int = DEFAULT_YEAR, resolved: bool = False) -> DataFrame:
    """Cost metrics for chosen states and conditions at a chosen grain (any of ``state``,
    ``condition`` (text), ``drg_cd`` and ``area_type``), the data behind dashboard filters."""
    rows = cost_rows(costs, ["drg_desc", "rndrng_prvdr_ruca"], year=year, resolved=resolved)
    if states is not None:
        rows = rows.where(F.col("state").isin(*states))
    if conditions is not None:
        rows = rows.where(F.col("drg_desc").isin(*conditions))
    if codes is not None:
        rows = rows.where(F.col("drg_cd").isin(*codes))
    grains = {
        "state": F.col("state"),
        "condition": F.col("drg_desc").alias("condition"),
        "drg_cd": F.col("drg_cd"),
        "area_type": area_type("rndrng_prvdr_ruca").alias("area_type"),
    }
    return cost_rollup(rows, [grains[g] for g in grain])


COST_SLICE_SQL = f"""
WITH {q.current_costs(2023)}
SELECT rndrng_prvdr_state_abrvtn AS state, drg_cd, {q.cost_measures()} FROM cur GROUP BY 1, 2
"""
