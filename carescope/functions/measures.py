"""Exact rounded arithmetic on Spark columns.

Every published figure of the study is a quotient rounded half away from zero.  Spark's decimal
division keeps at most six fraction digits and rounds them, so ``round(n / d, 2)`` can round twice
(100501 / 100001 = 1.00499995... would come out 1.01).  :func:`ratio` avoids that: it truncates the
exact quotient to ``scale + 1`` digits with integral division and rounds once.  All expressions
stay JVM-side and inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Exact for decimal and integral inputs.  NULL when either side is NULL or the divisor is 0.
    The truncated quotient ``numerator * 10^(scale+1) div denominator`` must fit a BIGINT, which
    holds for every measure of the study (payments, shares, percentages).
    """
    n = as_col(numerator)
    d = F.nullif(as_col(denominator), F.lit(0))
    truncated = F.call_function("div", n * F.lit(10 ** (scale + 1)), d)
    step = F.lit(Decimal(1).scaleb(-(scale + 1)))
    return F.round(truncated.cast(DecimalType(38, 0)) * step, scale)


def weighted_sum(value: Column | str, weight: Column | str) -> Column:
    """Aggregate ``sum(value * weight)``; rows with a NULL on either side add nothing."""
    return F.sum(as_col(value) * as_col(weight))


def weighted_mean(value: Column | str, weight: Column | str, scale: int = 2) -> Column:
    """Aggregate ``sum(value * weight) / sum(weight)``, exactly rounded.

    A row whose value is NULL still adds its weight to the divisor (it pulls the mean toward
    zero); a row whose weight is NULL counts in neither sum.  NULL on a zero divisor.
    """
    return ratio(weighted_sum(value, weight), F.sum(as_col(weight)), scale)


def mean(value: Column | str, scale: int = 2) -> Column:
    """Aggregate mean of the non-NULL values, exactly rounded; NULL when there are none."""
    v = as_col(value)
    return ratio(F.sum(v), F.count(v), scale)


def gap_pct(value: Column | str, baseline: Column | str, scale: int = 1) -> Column:
    """``(value - baseline) * 100 / baseline`` exactly rounded; NULL for a 0 or NULL baseline."""
    v, b = as_col(value), as_col(baseline)
    return ratio((v - b) * F.lit(100), b, scale)


def share_pct(part: Column | str, whole: Column | str, scale: int = 1) -> Column:
    """``part * 100 / whole`` exactly rounded; NULL when ``whole`` is 0 or NULL."""
    return ratio(as_col(part) * F.lit(100), whole, scale)


def decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Cast to ``decimal(precision, scale)``, the declared type of an output column."""
    return as_col(c).cast(DecimalType(precision, scale))


def unix_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp, counted in UTC whatever the session time zone."""
    micros = F.unix_micros(as_col(ts))
    day = F.lit(86_400_000_000)
    return F.call_function("div", micros - F.pmod(micros, day), day)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of ``spark.sql.session.timeZone``."""
    return F.date_from_unix_date(unix_day(ts).cast("int"))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days (floor) from ``start`` to ``end``."""
    diff = F.unix_micros(as_col(end)) - F.unix_micros(as_col(start))
    day = F.lit(86_400_000_000)
    return F.call_function("div", diff - F.pmod(diff, day), day)
