"""Result files: headed CSV exports and the whole study run.

A result file is what spreadsheets and dashboards receive: one CSV file with a header line, rows
in the analysis's order.  Decimals are written with their declared scale (``12.30`` keeps its
trailing zero, no thousands separator) and a NULL is an empty field.

Only region-level results (one row per state, area or condition, bounded by the code lists) are
written as a single file.  Rows are numbered in the analysis's order before they meet in one partition and
sorted by that number there, so the order does not depend on how Spark groups partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..sources.writers import read_written
from ..schemas import HOSPITAL_COSTS
from . import analyses, ingest

# A text no field can hold, so that an empty field reads back as an empty string, not NULL.
_NO_NULL_MARKER = "\u0000"
# Outer blanks are kept, and a quote inside a field is doubled, as spreadsheets expect.
_EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_csv_result(df: DataFrame, path: str) -> str:
    """Write ``df`` (already ordered) as one headed CSV file under the new folder ``path``."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    numbered = text.withColumn("_row", F.monotonically_increasing_id()).repartition(1).sortWithinPartitions("_row")
    (numbered.drop("_row").write.mode("errorifexists")
     .option("header", True).option("nullValue", "").option("emptyValue", "").options(**_EXACT_TEXT)
     .csv(path))
    return path


def read_csv_result(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A written result file read back as text: every field a string, empty fields as ``""``."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (spark.read.schema(schema).option("header", True)
            .option("nullValue", _NO_NULL_MARKER).option("emptyValue", "").options(**_EXACT_TEXT)
            .csv(path)
            .select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns]))


def state_cost_export(spark: SparkSession, costs: DataFrame, target: str,
                      condition: str = analyses.DEFAULT_CONDITION, year: int = analyses.DEFAULT_YEAR,
                      resolved: bool = False) -> DataFrame:
    """Write the state cost ranking as a headed CSV file under ``target``; return it read back."""
    ranking = analyses.state_cost_ranking(costs, condition=condition, year=year, resolved=resolved)
    path = write_csv_result(ranking, os.path.join(target, "state_cost_ranking"))
    return read_csv_result(spark, path, ranking.columns)


def eleven_analyses(costs: DataFrame, community: DataFrame, quality: DataFrame,
                    resolved: bool = False) -> dict[str, DataFrame]:
    """The study's eleven analyses with their default parameters, by result name."""
    r = resolved
    return {
        "condition_prevalence": analyses.condition_prevalence(costs, resolved=r),
        "state_cost_ranking": analyses.state_cost_ranking(costs, resolved=r),
        "area_cost_breakdown": analyses.area_cost_breakdown(costs, resolved=r),
        "state_comparison": analyses.state_comparison(costs, community, resolved=r),
        "state_scorecard": analyses.state_scorecard(costs, community, quality, resolved=r),
        "peer_comparison": analyses.peer_comparison(costs, community, quality, resolved=r),
        "rural_premium": analyses.rural_premium(costs, resolved=r),
        "cost_vs_vulnerability": analyses.cost_vs_vulnerability(costs, community, resolved=r),
        "vulnerability_vs_quality": analyses.vulnerability_vs_quality(community, quality),
        "cost_vs_quality": analyses.cost_vs_quality(costs, quality, resolved=r),
        "volume_efficiency": analyses.volume_efficiency(costs, resolved=r),
    }


def full_study_run(spark: SparkSession, costs: DataFrame, community: DataFrame, quality: DataFrame,
                   target: str) -> DataFrame:
    """Load and clean the three inputs under ``target``, run the eleven analyses on the curated
    cost and tract tables and write each result file.  Returns one row per written file: ``result``,
    ``path`` and ``rows`` (counted from the file itself)."""
    loaded = os.path.join(target, "curated")
    paths = ingest.load_hospital_costs(spark, costs, loaded)
    community_path = ingest.load_community_vulnerability(community, loaded)
    ingest.load_hospital_quality(quality, loaded)
    curated = read_written(spark, paths["hospital_costs"], HOSPITAL_COSTS)
    tracts = read_written(spark, community_path, ingest.CLEAN_COMMUNITY_SCHEMA)

    # The rating analyses parse the delivered rating text themselves, so they read the input.
    written = []
    for name, result in eleven_analyses(curated, tracts, quality, resolved=True).items():
        path = write_csv_result(result, os.path.join(target, "results", name))
        counted = read_csv_result(spark, path, result.columns).groupBy().count()
        written.append(counted.select(F.lit(name).alias("result"), F.lit(path).alias("path"),
                                      F.col("count").alias("rows")))
    out = written[0]
    for more in written[1:]:
        out = out.unionByName(more)
    return out
