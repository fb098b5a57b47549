"""Exact weighted median per group without holding a group in one task.

The weighted (lower) median of a group is the smallest value ``v`` whose cumulative weight (all
rows with value <= ``v``) reaches half of the group's weight.  A window sorted over the group
would do it, but it sends every row of a group to one task, and one state may hold a third of
the rows.

:func:`weighted_lower_median` instead selects the median digit by digit.  Values are integers
(payments in cents) shifted to be non-negative, written as four 11-bit digits.  Each pass keeps
only the rows whose higher digits equal the prefix chosen so far, sums their weights per group and
next digit (at most 2,048 rows per group after map-side partial aggregation), and picks the first
digit where the running weight reaches half.  Four passes give the exact value.  Only the per-group
selection (one row per group) is joined back, which adaptive execution broadcasts at run time;
the pre-aggregated base appears once per pass in the same plan and its shuffle is reused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 11
LEVELS = 4
# Values must lie in [-OFFSET, OFFSET): 2^42 cents is far above any payment of decimal(12,2).
OFFSET = 1 << (DIGIT_BITS * LEVELS - 2)


def _checked(value: Column) -> Column:
    out_of_range = (value < F.lit(-OFFSET)) | (value >= F.lit(OFFSET))
    return F.when(out_of_range, F.raise_error(F.lit("weighted median value out of range"))).otherwise(value)


def weighted_lower_median(
    rows: DataFrame, keys: Sequence[str], value: Column | str, weight: Column | str
) -> DataFrame:
    """Per group of ``keys`` (non-NULL): ``total_weight`` and ``median`` (an integer value).

    ``value`` must be integral and ``weight`` positive; rows with a NULL in either are ignored.
    """
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    base = (
        rows.where(v.isNotNull() & w.isNotNull() & (w > 0))
        .groupBy(*keys, (_checked(v.cast("bigint")) + F.lit(OFFSET)).alias("_v"))
        .agg(F.sum(w).alias("_w"))
    )
    selection = (
        base.groupBy(*keys)
        .agg(F.sum("_w").alias("_total"))
        .withColumns({"_prefix": F.lit(0).cast("bigint"), "_below": F.lit(0).cast("bigint")})
    )
    mask = (1 << DIGIT_BITS) - 1
    running = Window.partitionBy(*keys).orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for level in range(LEVELS):
        shift = DIGIT_BITS * (LEVELS - 1 - level)
        candidates = base.join(selection, keys).where(
            F.shiftright("_v", shift + DIGIT_BITS) == F.col("_prefix")
        )
        digits = (
            candidates.groupBy(*keys, "_prefix", "_below", "_total",
                               (F.shiftright("_v", shift).bitwiseAND(mask)).alias("_d"))
            .agg(F.sum("_w").alias("_dw"))
            .withColumn("_run", F.sum("_dw").over(running))
        )
        reached = digits.where(F.lit(2) * (F.col("_below") + F.col("_run")) >= F.col("_total"))
        first = reached.groupBy(*keys).agg(
            F.min_by(F.struct("_d", "_dw", "_run", "_prefix", "_below", "_total"), F.col("_d")).alias("_s")
        )
        selection = first.select(
            *keys,
            F.col("_s._total").alias("_total"),
            (F.shiftleft("_s._prefix", DIGIT_BITS).bitwiseOR(F.col("_s._d"))).alias("_prefix"),
            (F.col("_s._below") + F.col("_s._run") - F.col("_s._dw")).alias("_below"),
        )
    return selection.select(
        *keys, F.col("_total").alias("total_weight"), (F.col("_prefix") - F.lit(OFFSET)).alias("median")
    )
