"""Resolve delivered releases into the rows the analyses use.

Cost rows arrive in yearly files; a ``_release2`` file restates some rows of the first one, and
about half a percent of rows are delivered twice.  The *current* row of a key
(hospital, condition code, year) is its latest arrival, ties going to the greater file name.

Resolution is one aggregate, ``max_by(row, (received_at, source_file))`` grouped by the key.  Its
partial aggregation runs before the shuffle, so exact copies and superseded versions collapse
map-side: even a key whose copies are a third of the table ships one row per map task.  Filters on
key columns (such as the service year) are pushed below the aggregate into the Parquet scan.
Only the columns a caller names are carried through the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import clean_state, parse_rating
from ..schemas import COST_KEY, COST_VERSION_ORDER


def _carried(df: DataFrame, key: Iterable[str], columns: Iterable[str] | None) -> list[str]:
    key = list(key)
    names = df.columns if columns is None else list(columns)
    return [c for c in dict.fromkeys(names) if c not in key]


def latest_version(
    df: DataFrame,
    key: Iterable[str],
    order: Iterable[str],
    columns: Iterable[str] | None = None,
    earliest: bool = False,
) -> DataFrame:
    """One row per ``key``: the row with the greatest (or, with ``earliest``, least) ``order``.

    ``columns`` lists what to carry besides the key (default: every column).  Rows equal in key
    and order must be copies, which the cost and rating releases promise.
    """
    key = list(key)
    carried = _carried(df, key, columns)
    ordering = F.struct(*order)
    pick = F.min_by if earliest else F.max_by
    value = F.struct(*carried) if carried else F.struct(F.lit(True).alias("_present"))
    out = df.groupBy(*key).agg(pick(value, ordering).alias("_row"))
    return out.select(*key, *[F.col(f"_row.{c}").alias(c) for c in carried])


def current_cost_rows(
    costs: DataFrame,
    columns: Iterable[str] | None = None,
    year: int | None = None,
    resolved: bool = False,
) -> DataFrame:
    """Current cost rows: copies once, then per key the latest ``received_at`` (ties to the
    greater ``source_file``).  ``year`` keeps one service year, filtered at the scan.

    With ``resolved`` the input is already a curated table of current rows (as written by the
    cost load job), so the rows are only filtered and pruned: resolve once, analyse many times.
    """
    if year is not None:
        costs = costs.where(F.col("data_year") == F.lit(year))
    if resolved:
        return costs.select(*COST_KEY, *_carried(costs, COST_KEY, columns))
    return latest_version(costs, COST_KEY, COST_VERSION_ORDER, columns)


def first_cost_rows(
    costs: DataFrame,
    columns: Iterable[str] | None = None,
    year: int | None = None,
) -> DataFrame:
    """First-release cost rows: per key the earliest ``received_at`` (ties to the lesser file)."""
    if year is not None:
        costs = costs.where(F.col("data_year") == F.lit(year))
    return latest_version(costs, COST_KEY, COST_VERSION_ORDER, columns, earliest=True)


def latest_release(quality: DataFrame):
    """Scalar subquery: the latest ``release_date`` of the rating table."""
    return quality.select(F.max("release_date")).scalar()


def release_rows(quality: DataFrame, release=None) -> DataFrame:
    """Rating rows of one release (default the latest), copies included, with a clean state and
    a numeric rating.  The release filter reaches the Parquet scan when ``release`` is given."""
    wanted = latest_release(quality) if release is None else F.lit(release).cast("timestamp")
    return (
        quality.where(F.col("release_date") == wanted)
        .withColumn("state", clean_state("state"))
        .withColumn("overall_rating", parse_rating("hospital_overall_rating"))
    )
