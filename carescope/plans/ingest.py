"""Load jobs: turn the delivered releases into curated tables, and record what cleaning touched.

* Costs: copies once, restatements applied as upserts on (hospital, condition code, year); the
  curated table keeps every current row, even failing ones, and is partitioned by service year.
  Rows failing the cleaning rules are also written to a quarantine table.
* Community: the -999 missing marker becomes NULL in the seven analysis measures.
* Quality: one row per facility and release with a numeric rating and a clean state code,
  partitioned by release.

The ``*_rows`` functions are lazy; the ``load_*`` functions write under a fresh folder and return
the written tables read back.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from ..functions.bands import valid_ruca
from ..functions.cleaning import MISSING_MARKER, clean_state, is_numeric_rating, null_sentinel, parse_rating
from ..operators.current import current_cost_rows, latest_version, release_rows
from ..schemas import COMMUNITY_MEASURES, COMMUNITY_VULNERABILITY, COST_KEY, COST_VERSION_ORDER, HOSPITAL_COSTS
from ..sources.writers import read_written, write_table
from . import sqltext as q

_MEASURES = [src for _, src in COMMUNITY_MEASURES]

# ---------------------------------------------------------------------------------------------
# Costs


def curated_costs(costs: DataFrame) -> DataFrame:
    """Current cost rows with every input column, in input order.

    The year leads the key: rows then leave the resolution sorted as the table partitioned by year needs them,
    and the write does not sort them again."""
    key = sorted(COST_KEY, key=lambda c: c != "data_year")
    return latest_version(costs, key, COST_VERSION_ORDER).select(*HOSPITAL_COSTS.fieldNames())


INGEST_HOSPITAL_COSTS_SQL = f"""
WITH {q.current_costs(None)}
SELECT * FROM cur
"""

def cost_rules() -> tuple[tuple[str, Column], ...]:
    """Cleaning rules of a current cost row, in the order a failing row is reported."""
    return (
        ("missing_discharges", F.col("tot_dschrgs").isNull()),
        ("zero_discharges", F.col("tot_dschrgs") == 0),
        ("missing_payment", F.col("avg_tot_pymt_amt").isNull()),
        ("invalid_ruca", ~valid_ruca("rndrng_prvdr_ruca")),
    )


def _first_failure(rules) -> Column:
    expr = None
    for name, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def cost_quarantine(costs: DataFrame, resolved: bool = False) -> DataFrame:
    """Current cost rows failing a cleaning rule, with the first rule each fails."""
    rows = current_cost_rows(costs, ["tot_dschrgs", "avg_tot_pymt_amt", "rndrng_prvdr_ruca"], resolved=resolved)
    return (
        rows.withColumn("reason", _first_failure(cost_rules()))
        .where(F.col("reason").isNotNull())
        .select(*COST_KEY, "reason")
    )


COST_QUARANTINE_SQL = f"""
WITH {q.current_costs(None)}
SELECT rndrng_prvdr_ccn, drg_cd, data_year,
       CASE WHEN tot_dschrgs IS NULL THEN 'missing_discharges'
            WHEN tot_dschrgs = 0 THEN 'zero_discharges'
            WHEN avg_tot_pymt_amt IS NULL THEN 'missing_payment'
            WHEN rndrng_prvdr_ruca IS NULL OR rndrng_prvdr_ruca < 1 OR rndrng_prvdr_ruca > 10 THEN 'invalid_ruca'
       END AS reason
FROM cur WHERE reason IS NOT NULL
"""

QUARANTINE_SCHEMA = StructType([
    StructField("rndrng_prvdr_ccn", StringType()),
    StructField("drg_cd", StringType()),
    StructField("data_year", IntegerType()),
    StructField("reason", StringType()),
])


def load_hospital_costs(spark: SparkSession, costs: DataFrame, target: str) -> dict[str, str]:
    """Write the curated cost table (partitioned by year) and its quarantine table.

    The curated rows are written once and the quarantine is derived from the written table, so
    resolution runs a single time.  Returns the two folders.
    """
    curated_path = write_table(curated_costs(costs), os.path.join(target, "hospital_costs"), ["data_year"])
    curated = read_written(spark, curated_path, HOSPITAL_COSTS)
    quarantine_path = write_table(cost_quarantine(curated, resolved=True), os.path.join(target, "cost_quarantine"))
    return {"hospital_costs": curated_path, "cost_quarantine": quarantine_path}


def cost_reference_check(costs: DataFrame, drg_codes: DataFrame, state_codes: DataFrame,
                         resolved: bool = False) -> DataFrame:
    """Current cost rows that disagree with the code lists, with the first failed rule.

    The code lists are a few hundred rows; Spark broadcasts them by its own size estimate.
    """
    rows = current_cost_rows(
        costs, ["rndrng_prvdr_state_abrvtn", "rndrng_prvdr_state_fips"], resolved=resolved
    )
    codes = drg_codes.select("drg_cd", F.lit(True).alias("_known_code")).distinct()
    states = state_codes.select(
        F.col("state_abbr").alias("rndrng_prvdr_state_abrvtn"),
        F.lpad(F.col("state_fips").cast("string"), 2, "0").alias("_fips"),
    )
    joined = rows.join(codes, "drg_cd", "left").join(states, "rndrng_prvdr_state_abrvtn", "left")
    rules = (
        ("unknown_condition", F.col("_known_code").isNull()),
        ("unknown_state", F.col("_fips").isNull()),
        ("fips_mismatch", ~F.col("rndrng_prvdr_state_fips").eqNullSafe(F.col("_fips"))),
        ("id_prefix_mismatch", ~F.substring("rndrng_prvdr_ccn", 1, 2).eqNullSafe(F.col("_fips"))),
    )
    return (
        joined.withColumn("reason", _first_failure(rules))
        .where(F.col("reason").isNotNull())
        .select(*COST_KEY, "reason")
    )


COST_REFERENCE_CHECK_SQL = f"""
WITH {q.current_costs(None)},
st AS (SELECT state_abbr, lpad(CAST(state_fips AS VARCHAR), 2, '0') AS fips FROM state_codes)
SELECT rndrng_prvdr_ccn, drg_cd, data_year,
       CASE WHEN drg_cd NOT IN (SELECT drg_cd FROM drg_codes) THEN 'unknown_condition'
            WHEN st.fips IS NULL THEN 'unknown_state'
            WHEN rndrng_prvdr_state_fips IS DISTINCT FROM st.fips THEN 'fips_mismatch'
            WHEN substr(rndrng_prvdr_ccn, 1, 2) IS DISTINCT FROM st.fips THEN 'id_prefix_mismatch'
       END AS reason
FROM cur LEFT JOIN st ON cur.rndrng_prvdr_state_abrvtn = st.state_abbr
WHERE reason IS NOT NULL
"""

# ---------------------------------------------------------------------------------------------
# Community

CLEAN_COMMUNITY_COLUMNS = ["fips", "st_abbr", "stcnty", "e_totpop", *_MEASURES]


def cleaned_community(community: DataFrame) -> DataFrame:
    """Tract rows with the -999 marker read as NULL in the seven analysis measures."""
    return community.select(
        "fips", "st_abbr", "stcnty", "e_totpop", *[null_sentinel(c).alias(c) for c in _MEASURES]
    )


INGEST_COMMUNITY_VULNERABILITY_SQL = f"""
WITH {q.community_clean()}
SELECT fips, st_abbr, stcnty, e_totpop, rpl_themes, ep_pov150, ep_uninsur, ep_unemp, ep_age65, ep_age17, ep_disabl
FROM com
"""


def load_community_vulnerability(community: DataFrame, target: str) -> str:
    return write_table(cleaned_community(community), os.path.join(target, "community_vulnerability"))


CLEAN_COMMUNITY_SCHEMA = StructType([COMMUNITY_VULNERABILITY[c] for c in CLEAN_COMMUNITY_COLUMNS])

# ---------------------------------------------------------------------------------------------
# Quality


def cleaned_quality(quality: DataFrame) -> DataFrame:
    """One row per facility and release: copies once, clean state, numeric rating.

    Rows equal in (facility, release) are copies, so a distinct over the cleaned projection is the
    de-duplication; it is a hash aggregate whose partial step collapses copies map-side.
    """
    return quality.select(
        "facility_id",
        "release_date",
        "facility_name",
        clean_state("state").alias("state"),
        parse_rating("hospital_overall_rating").alias("overall_rating"),
    ).distinct()


INGEST_HOSPITAL_QUALITY_SQL = """
SELECT DISTINCT facility_id, release_date, facility_name, upper(trim(state)) AS state,
       CASE WHEN trim(hospital_overall_rating) IN ('1','2','3','4','5')
            THEN CAST(trim(hospital_overall_rating) AS INTEGER) END AS overall_rating
FROM hospital_quality
"""

CLEAN_QUALITY_SCHEMA = StructType([
    StructField("facility_id", StringType()),
    StructField("release_date", TimestampType()),
    StructField("facility_name", StringType()),
    StructField("state", StringType()),
    StructField("overall_rating", IntegerType()),
])


def load_hospital_quality(quality: DataFrame, target: str) -> str:
    return write_table(cleaned_quality(quality), os.path.join(target, "hospital_quality"), ["release_date"])


def quality_snapshot(quality: DataFrame, release=None) -> DataFrame:
    """One rating release as the analyses use it: one row per facility (copies once)."""
    return release_rows(quality, release).select("facility_id", "state", "overall_rating").distinct()


QUALITY_SNAPSHOT_SQL = f"""
WITH {q.release_ratings()}
SELECT DISTINCT facility_id, state, overall_rating FROM rat
"""

# ---------------------------------------------------------------------------------------------
# Cleaning audit


def _one_row_counts(df: DataFrame, table: str, counts: dict[str, Column]) -> DataFrame:
    """Aggregate ``counts`` to one row, then unpivot to (table_name, rule, affected)."""
    row = df.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in counts.items()])
    return row.unpivot([], list(counts), "rule", "affected").select(
        F.lit(table).alias("table_name"), "rule", "affected"
    )


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0))


def cleaning_audit(costs: DataFrame, community: DataFrame, quality: DataFrame) -> DataFrame:
    """Values each cleaning rule touches, per table and rule; every rule appears, 0 if unused."""
    # One aggregate gives each key's copies, superseded versions and current row.  Distinct rows are told by a hash
    # of all columns; it passes over nulls, so it also takes which columns are null.
    version = F.xxhash64(*costs.columns, *[F.col(c).isNull() for c in costs.columns])
    current = F.max_by(F.struct("tot_dschrgs", "avg_tot_pymt_amt", "rndrng_prvdr_ruca"), F.struct(*COST_VERSION_ORDER))
    keys = costs.groupBy(*COST_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.size(F.collect_set(version)).alias("v"), current.alias("row")
    ).select("n", "v", "row.*")
    cost_part = _one_row_counts(keys, "hospital_costs", {
        "exact_repeat": F.sum(F.col("n") - F.col("v")),
        "superseded": F.sum(F.col("v") - 1),
        **{name: _count_if(cond) for name, cond in cost_rules()},
    })
    marker = sum((F.when(F.col(c) == MISSING_MARKER, 1).otherwise(0) for c in _MEASURES), F.lit(0))
    community_part = _one_row_counts(community, "community_vulnerability", {"missing_marker": F.sum(marker)})
    q_copies = quality.groupBy(*quality.columns).agg(F.count(F.lit(1)).alias("n"))
    quality_part = _one_row_counts(
        q_copies,
        "hospital_quality",
        {
            "exact_repeat": F.sum(F.col("n") - 1),
            "rating_not_numeric": _count_if(~is_numeric_rating("hospital_overall_rating")),
            "state_not_clean": _count_if(~F.col("state").eqNullSafe(clean_state("state"))),
        },
    )
    return cost_part.unionByName(community_part).unionByName(quality_part)


CLEANING_AUDIT_SQL = f"""
WITH {q.current_costs(None)},
dc AS (SELECT DISTINCT * FROM hospital_costs),
dq AS (SELECT DISTINCT * FROM hospital_quality)
SELECT 'hospital_costs' AS table_name, 'exact_repeat' AS rule,
       CAST((SELECT COUNT(*) FROM hospital_costs) - (SELECT COUNT(*) FROM dc) AS BIGINT) AS affected
UNION ALL SELECT 'hospital_costs', 'superseded',
       CAST((SELECT COUNT(*) FROM dc) - (SELECT COUNT(*) FROM cur) AS BIGINT)
UNION ALL SELECT 'hospital_costs', 'missing_discharges', CAST(COUNT(*) FILTER (WHERE tot_dschrgs IS NULL) AS BIGINT) FROM cur
UNION ALL SELECT 'hospital_costs', 'zero_discharges', CAST(COUNT(*) FILTER (WHERE tot_dschrgs = 0) AS BIGINT) FROM cur
UNION ALL SELECT 'hospital_costs', 'missing_payment', CAST(COUNT(*) FILTER (WHERE avg_tot_pymt_amt IS NULL) AS BIGINT) FROM cur
UNION ALL SELECT 'hospital_costs', 'invalid_ruca',
       CAST(COUNT(*) FILTER (WHERE rndrng_prvdr_ruca IS NULL OR rndrng_prvdr_ruca < 1 OR rndrng_prvdr_ruca > 10) AS BIGINT) FROM cur
UNION ALL SELECT 'community_vulnerability', 'missing_marker',
       CAST(SUM((rpl_themes = -999)::INT + (ep_pov150 = -999)::INT + (ep_uninsur = -999)::INT + (ep_unemp = -999)::INT
            + (ep_age65 = -999)::INT + (ep_age17 = -999)::INT + (ep_disabl = -999)::INT) AS BIGINT)
       FROM community_vulnerability
UNION ALL SELECT 'hospital_quality', 'exact_repeat',
       CAST((SELECT COUNT(*) FROM hospital_quality) - (SELECT COUNT(*) FROM dq) AS BIGINT)
UNION ALL SELECT 'hospital_quality', 'rating_not_numeric',
       CAST(COUNT(*) FILTER (WHERE trim(hospital_overall_rating) NOT IN ('1','2','3','4','5')
                              OR hospital_overall_rating IS NULL) AS BIGINT) FROM dq
UNION ALL SELECT 'hospital_quality', 'state_not_clean',
       CAST(COUNT(*) FILTER (WHERE state IS DISTINCT FROM upper(trim(state))) AS BIGINT) FROM dq
"""
