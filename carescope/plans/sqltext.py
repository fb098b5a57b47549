"""Pieces of DuckDB SQL used to state, independently of Spark, what the analyses return.

The statements built from these pieces are module constants beside each analysis and read the
raw inputs registered as views under their table names.  DuckDB divides decimals as doubles, so
:func:`ratio` scales both sides to 128-bit integers, truncates with ``//`` and rounds once, the
same exact rule the Spark code follows.
"""

from __future__ import annotations

DEFAULT_CONDITION = "SYSTEMIC BLOOD INFECTION WITHOUT PROLONGED VENTILATION WITH MCC"


def ratio(n: str, d: str, s: int) -> str:
    """Exact ``n / d`` rounded half away from zero to ``s`` places (inputs of scale <= 6)."""
    step = "0." + "0" * s + "1"
    return (
        f"ROUND(CAST(CAST(({n}) * {10 ** (s + 1)} * 1000000 AS HUGEINT) // "
        f"NULLIF(CAST(({d}) * 1000000 AS HUGEINT), 0) AS DECIMAL(38,0)) * {step}, {s})"
    )


def wmean(v: str, w: str, s: int) -> str:
    return ratio(f"SUM(({v}) * ({w}))", f"SUM({w})", s)


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def current_costs(year: int | None = 2023, name: str = "cur") -> str:
    """CTE of current cost rows: copies once, then the latest version per key."""
    where = "" if year is None else f"WHERE data_year = {year}"
    return f"""{name} AS (
  SELECT * FROM (SELECT DISTINCT * FROM hospital_costs {where}) d
  QUALIFY row_number() OVER (PARTITION BY rndrng_prvdr_ccn, drg_cd, data_year
                             ORDER BY received_at DESC, source_file DESC) = 1)"""


def first_costs(year: int | None = None, name: str = "fst") -> str:
    where = "" if year is None else f"WHERE data_year = {year}"
    return f"""{name} AS (
  SELECT * FROM (SELECT DISTINCT * FROM hospital_costs {where}) d
  QUALIFY row_number() OVER (PARTITION BY rndrng_prvdr_ccn, drg_cd, data_year
                             ORDER BY received_at ASC, source_file ASC) = 1)"""


def release_ratings(name: str = "rat") -> str:
    """CTE of the latest rating release, copies included, with clean state and rating."""
    return f"""{name} AS (
  SELECT facility_id, facility_name, zip_code, upper(trim(state)) AS state,
         CASE WHEN trim(hospital_overall_rating) IN ('1','2','3','4','5')
              THEN CAST(trim(hospital_overall_rating) AS INTEGER) END AS overall_rating
  FROM hospital_quality
  WHERE release_date = (SELECT max(release_date) FROM hospital_quality))"""


def community_clean(name: str = "com") -> str:
    cols = ", ".join(
        f"NULLIF({c}, -999) AS {c}"
        for c in ("rpl_themes", "ep_pov150", "ep_uninsur", "ep_unemp", "ep_age65", "ep_age17", "ep_disabl")
    )
    return f"""{name} AS (
  SELECT fips, st, st_abbr, stcnty, county, e_totpop, {cols} FROM community_vulnerability)"""


def community_measures(pct_scale: int, pct_type: str) -> str:
    pairs = (
        ("pct_poverty", "ep_pov150"),
        ("pct_uninsured", "ep_uninsur"),
        ("pct_unemployed", "ep_unemp"),
        ("pct_elderly", "ep_age65"),
        ("pct_youth", "ep_age17"),
        ("pct_disabled", "ep_disabl"),
    )
    parts = [f"CAST({wmean('rpl_themes', 'e_totpop', 2)} AS DECIMAL(10,2)) AS avg_vulnerability"]
    parts += [f"CAST({wmean(src, 'e_totpop', pct_scale)} AS {pct_type}) AS {name}" for name, src in pairs]
    return ",\n       ".join(parts)


def cost_measures() -> str:
    return (
        "CAST(SUM(tot_dschrgs) AS BIGINT) AS total_patients, "
        "CAST(COUNT(DISTINCT rndrng_prvdr_ccn) AS BIGINT) AS num_hospitals, "
        f"CAST({wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS avg_payment"
    )


def area_type(col: str = "rndrng_prvdr_ruca") -> str:
    return (
        f"CASE WHEN {col} <= 3 THEN 'urban' WHEN {col} <= 6 THEN 'suburban' "
        f"WHEN {col} <= 10 THEN 'rural' END"
    )


def vulnerability_band(col: str) -> str:
    return (
        f"CASE WHEN {col} >= 0.75 THEN 'High vulnerability' WHEN {col} >= 0.50 THEN 'Above avg vulnerability' "
        f"WHEN {col} >= 0.25 THEN 'Below avg vulnerability' ELSE 'Low vulnerability' END"
    )


def quality_band(col: str) -> str:
    return (
        f"CASE WHEN {col} >= 4.5 THEN 'Excellent' WHEN {col} >= 4 THEN 'Above average' "
        f"WHEN {col} >= 3 THEN 'Average' WHEN {col} >= 2 THEN 'Below average' ELSE 'Poor' END"
    )
