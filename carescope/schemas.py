"""Declared schemas of the five inputs, as the public releases deliver them.

Inputs are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HOSPITAL_COSTS = _schema(
    ("rndrng_prvdr_ccn", StringType()),
    ("rndrng_prvdr_org_name", StringType()),
    ("rndrng_prvdr_city", StringType()),
    ("rndrng_prvdr_state_fips", StringType()),
    ("rndrng_prvdr_zip5", StringType()),
    ("rndrng_prvdr_state_abrvtn", StringType()),
    ("rndrng_prvdr_ruca", DecimalType(4, 1)),
    ("rndrng_prvdr_ruca_desc", StringType()),
    ("drg_cd", StringType()),
    ("drg_desc", StringType()),
    ("tot_dschrgs", LongType()),
    ("avg_submtd_cvrd_chrg", DecimalType(14, 2)),
    ("avg_tot_pymt_amt", DecimalType(12, 2)),
    ("avg_mdcr_pymt_amt", DecimalType(12, 2)),
    ("data_year", IntegerType()),
    ("source_file", StringType()),
    ("received_at", TimestampType()),
)

HOSPITAL_QUALITY = _schema(
    ("facility_id", StringType()),
    ("facility_name", StringType()),
    ("address", StringType()),
    ("city_town", StringType()),
    ("state", StringType()),
    ("zip_code", StringType()),
    ("county_parish", StringType()),
    ("telephone_number", StringType()),
    ("hospital_type", StringType()),
    ("hospital_ownership", StringType()),
    ("emergency_services", StringType()),
    ("hospital_overall_rating", StringType()),
    ("hospital_overall_rating_footnote", StringType()),
    ("release_date", TimestampType()),
)

_MEASURE = DecimalType(9, 4)

COMMUNITY_VULNERABILITY = _schema(
    ("fips", LongType()),
    ("st", LongType()),
    ("state", StringType()),
    ("st_abbr", StringType()),
    ("stcnty", LongType()),
    ("county", StringType()),
    ("location", StringType()),
    ("area_sqmi", DoubleType()),
    ("e_totpop", LongType()),
    ("m_totpop", LongType()),
    ("ep_pov150", _MEASURE),
    ("ep_uninsur", _MEASURE),
    ("ep_unemp", _MEASURE),
    ("ep_age65", _MEASURE),
    ("ep_age17", _MEASURE),
    ("ep_disabl", _MEASURE),
    ("e_pov150", LongType()),
    ("rpl_theme1", _MEASURE),
    ("rpl_theme2", _MEASURE),
    ("rpl_theme3", _MEASURE),
    ("rpl_theme4", _MEASURE),
    ("rpl_themes", _MEASURE),
)

DRG_CODES = _schema(
    ("drg_cd", StringType()),
    ("drg_desc", StringType()),
    ("drg_desc_abbrev", StringType()),
    ("mdc_cd", StringType()),
    ("drg_type", StringType()),
    ("relative_weight", DecimalType(8, 4)),
)

STATE_CODES = _schema(
    ("state_abbr", StringType()),
    ("state_fips", LongType()),
    ("state_name", StringType()),
    ("census_region", StringType()),
    ("census_division", StringType()),
)

ZIP_COUNTIES = _schema(
    ("zip5", StringType()),
    ("state_abbr", StringType()),
    ("stcnty", LongType()),
    ("addr_share", DecimalType(5, 4)),
)

SCHEMAS = {
    "hospital_costs": HOSPITAL_COSTS,
    "hospital_quality": HOSPITAL_QUALITY,
    "community_vulnerability": COMMUNITY_VULNERABILITY,
    "drg_codes": DRG_CODES,
    "state_codes": STATE_CODES,
    "zip_counties": ZIP_COUNTIES,
}

# Key of a cost row: one hospital, one condition code, one service year.
COST_KEY = ("rndrng_prvdr_ccn", "drg_cd", "data_year")

# Order that decides which version of a cost row is current: latest arrival, then the greater
# file name in code-point order.
COST_VERSION_ORDER = ("received_at", "source_file")

# The seven community measures the analyses weight by population, with their output names.
COMMUNITY_MEASURES = (
    ("avg_vulnerability", "rpl_themes"),
    ("pct_poverty", "ep_pov150"),
    ("pct_uninsured", "ep_uninsur"),
    ("pct_unemployed", "ep_unemp"),
    ("pct_elderly", "ep_age65"),
    ("pct_youth", "ep_age17"),
    ("pct_disabled", "ep_disabl"),
)
