"""Rollups to other region keys: census division, county, and the bands states fall in.

A weighted mean over a coarser region is not a mean of state means, so these rollups carry exact
partial sums (``sum(value * weight)`` and ``sum(weight)``) per state, join the few per-state rows
to the region key, add the sums up and divide once.  Raw rows are aggregated map-side and never
joined; each join is between per-state results of a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bands import quality_category, vulnerability_category
from ..functions.measures import decimal, ratio, weighted_sum
from ..operators.current import current_cost_rows, release_rows
from ..operators.rollups import clean_community, community_measures
from ..schemas import COMMUNITY_MEASURES
from . import analyses as a
from . import sqltext as q

PAYMENT = "avg_tot_pymt_amt"
DISCHARGES = "tot_dschrgs"


def _cost_sums(costs: DataFrame, year: int, resolved: bool) -> DataFrame:
    """Per state: ``patients = sum(w)`` and ``paid = sum(v * w)`` of the year's current rows."""
    rows = a.cost_rows(costs, year=year, resolved=resolved)
    return rows.groupBy("state").agg(
        F.sum(DISCHARGES).alias("patients"), weighted_sum(PAYMENT, DISCHARGES).alias("paid")
    )


def _cost_from_sums(sums: DataFrame, key: str) -> DataFrame:
    return sums.groupBy(key).agg(
        F.count(F.lit(1)).alias("num_states"),
        F.sum("patients").alias("total_patients"),
        decimal(ratio(F.sum("paid"), F.sum("patients"), 2), 20, 2).alias("avg_payment"),
    )


def division_scorecard(costs: DataFrame, community: DataFrame, quality: DataFrame, state_codes: DataFrame,
                       year: int = a.DEFAULT_YEAR, release=None, resolved: bool = False) -> DataFrame:
    """Weighted payment, population, weighted vulnerability and mean rating per census division."""
    codes = state_codes.select("state_abbr", "state_fips", "census_division")
    by_abbr = codes.select(F.col("state_abbr").alias("state"), "census_division")
    cost = _cost_from_sums(_cost_sums(costs, year, resolved).join(by_abbr, "state"), "census_division")
    tracts = community.groupBy("st").agg(
        F.sum("e_totpop").alias("pop"),
        weighted_sum(F.nullif(F.col("rpl_themes"), F.lit(-999)), "e_totpop").alias("vul"),
    )
    comm = (
        tracts.join(codes, tracts["st"] == codes["state_fips"])
        .groupBy("census_division")
        .agg(
            F.sum("pop").alias("total_population"),
            decimal(ratio(F.sum("vul"), F.sum("pop"), 2), 10, 2).alias("avg_vulnerability"),
        )
    )
    ratings = release_rows(quality, release).groupBy("state").agg(
        F.sum("overall_rating").alias("stars"), F.count("overall_rating").alias("rated")
    )
    qual = (
        ratings.join(by_abbr, "state")
        .groupBy("census_division")
        .agg(decimal(ratio(F.sum("stars"), F.sum("rated"), 2), 10, 2).alias("avg_quality_rating"))
    )
    return (
        cost.join(comm, "census_division")
        .join(qual, "census_division")
        .select("census_division", "avg_payment", "total_population", "avg_vulnerability", "avg_quality_rating")
    )


DIVISION_SCORECARD_SQL = f"""
WITH {q.current_costs(2023)}, {q.community_clean()}, {q.release_ratings()},
cost AS (SELECT s.census_division,
                CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS avg_payment
         FROM cur JOIN state_codes s ON cur.rndrng_prvdr_state_abrvtn = s.state_abbr GROUP BY 1),
comm AS (SELECT s.census_division, CAST(SUM(e_totpop) AS BIGINT) AS total_population,
                CAST({q.wmean('rpl_themes', 'e_totpop', 2)} AS DECIMAL(10,2)) AS avg_vulnerability
         FROM com JOIN state_codes s ON com.st = s.state_fips GROUP BY 1),
qual AS (SELECT s.census_division,
                CAST({q.ratio('SUM(overall_rating)', 'COUNT(overall_rating)', 2)} AS DECIMAL(10,2)) AS avg_quality_rating
         FROM rat JOIN state_codes s ON rat.state = s.state_abbr GROUP BY 1)
SELECT c.census_division, avg_payment, total_population, avg_vulnerability, avg_quality_rating
FROM cost c JOIN comm m ON c.census_division = m.census_division
JOIN qual r ON c.census_division = r.census_division
"""


def county_vulnerability_rollup(community: DataFrame) -> DataFrame:
    """Tracts, population and population-weighted vulnerability profile per county."""
    tracts = clean_community(
        community.select("stcnty", "st_abbr", "county", "e_totpop", *[src for _, src in COMMUNITY_MEASURES])
    )
    return tracts.groupBy("stcnty").agg(
        F.min("st_abbr").alias("st_abbr"),
        F.min("county").alias("county"),
        F.count(F.lit(1)).alias("num_tracts"),
        F.sum("e_totpop").alias("total_population"),
        *community_measures(2),
    )


COUNTY_VULNERABILITY_ROLLUP_SQL = f"""
WITH {q.community_clean()}
SELECT stcnty, MIN(st_abbr) st_abbr, MIN(county) county, CAST(COUNT(*) AS BIGINT) num_tracts,
       CAST(SUM(e_totpop) AS BIGINT) total_population,
       {q.community_measures(2, 'DECIMAL(10,2)')}
FROM com GROUP BY stcnty
"""


def county_cost_rollup(costs: DataFrame, zip_counties: DataFrame, community: DataFrame, year: int = a.DEFAULT_YEAR,
                       resolved: bool = False) -> DataFrame:
    """Weighted payment per state and county beside the county's population and vulnerability.

    A postal code counts for the county that holds most of its addresses in the hospital's state (ties to the
    smaller county id).  Hospitals whose postal code is not listed make up a row without a county.  Costs are
    summed per hospital and postal code before they meet the list.
    """
    hospitals = (
        current_cost_rows(costs, [a.STATE, "rndrng_prvdr_zip5", PAYMENT, DISCHARGES], year=year, resolved=resolved)
        .groupBy(F.col(a.STATE).alias("state"), F.col("rndrng_prvdr_zip5").alias("zip5"), "rndrng_prvdr_ccn")
        .agg(F.sum(DISCHARGES).alias("patients"), weighted_sum(PAYMENT, DISCHARGES).alias("paid"))
    )
    county = zip_counties.groupBy("zip5", F.col("state_abbr").alias("state")).agg(
        F.max_by("stcnty", F.struct("addr_share", -F.col("stcnty"))).alias("stcnty")
    )
    needs = county_vulnerability_rollup(community).select("stcnty", "total_population", "avg_vulnerability")
    return (
        hospitals.join(county, ["zip5", "state"], "left")
        .groupBy("state", "stcnty", "rndrng_prvdr_ccn").agg(F.sum("patients").alias("patients"), F.sum("paid").alias("paid"))
        .groupBy("state", "stcnty").agg(
            F.sum("patients").alias("total_patients"),
            F.count("rndrng_prvdr_ccn").alias("num_hospitals"),
            decimal(ratio(F.sum("paid"), F.sum("patients"), 2), 20, 2).alias("avg_payment"),
        )
        .join(needs, "stcnty", "left")
        .select("state", "stcnty", "total_patients", "num_hospitals", "avg_payment", "total_population", "avg_vulnerability")
    )


COUNTY_COST_ROLLUP_SQL = f"""
WITH {q.current_costs(2023)},
z AS (SELECT zip5, state_abbr, stcnty FROM zip_counties
      QUALIFY row_number() OVER (PARTITION BY zip5, state_abbr ORDER BY addr_share DESC, stcnty) = 1),
c AS (SELECT rndrng_prvdr_state_abrvtn AS state, stcnty, {q.cost_measures()}
      FROM cur LEFT JOIN z ON rndrng_prvdr_zip5 = zip5 AND rndrng_prvdr_state_abrvtn = state_abbr GROUP BY 1, 2),
v AS ({COUNTY_VULNERABILITY_ROLLUP_SQL})
SELECT c.state, c.stcnty, total_patients, num_hospitals, avg_payment, total_population, avg_vulnerability
FROM c LEFT JOIN v ON c.stcnty = v.stcnty
"""


def vulnerability_band_costs(costs: DataFrame, community: DataFrame, year: int = a.DEFAULT_YEAR,
                             resolved: bool = False) -> DataFrame:
    """Weighted payment of the hospitals in the states of each vulnerability band."""
    bands = a._community_by_state(community, 2).select(
        "state", vulnerability_category("avg_vulnerability").alias("vulnerability_category")
    )
    sums = _cost_sums(costs, year, resolved).join(bands, "state")
    return _cost_from_sums(sums, "vulnerability_category")


VULNERABILITY_BAND_COSTS_SQL = f"""
WITH {q.current_costs(2023)}, {a._COMM_SQL},
b AS (SELECT state, {q.vulnerability_band('avg_vulnerability')} AS vulnerability_category FROM comm)
SELECT vulnerability_category, CAST(COUNT(DISTINCT b.state) AS BIGINT) num_states,
       CAST(SUM(tot_dschrgs) AS BIGINT) total_patients,
       CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS avg_payment
FROM cur JOIN b ON cur.rndrng_prvdr_state_abrvtn = b.state GROUP BY 1
"""


def quality_band_costs(costs: DataFrame, quality: DataFrame, year: int = a.DEFAULT_YEAR, release=None,
                       resolved: bool = False) -> DataFrame:
    """Weighted payment of the hospitals in the states of each quality band."""
    bands = a._quality_by_state(quality, release).select(
        "state", quality_category("avg_quality_rating").alias("quality_category")
    )
    sums = _cost_sums(costs, year, resolved).join(bands, "state")
    return _cost_from_sums(sums, "quality_category")


QUALITY_BAND_COSTS_SQL = f"""
WITH {q.current_costs(2023)}, {a._QUAL_SQL},
b AS (SELECT state, {q.quality_band('avg_quality_rating')} AS quality_category FROM qual)
SELECT quality_category, CAST(COUNT(DISTINCT b.state) AS BIGINT) num_states,
       CAST(SUM(tot_dschrgs) AS BIGINT) total_patients,
       CAST({q.wmean('avg_tot_pymt_amt', 'tot_dschrgs', 2)} AS DECIMAL(20,2)) AS avg_payment
FROM cur JOIN b ON cur.rndrng_prvdr_state_abrvtn = b.state GROUP BY 1
"""
