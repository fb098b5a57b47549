"""Band labels the study assigns to rounded measures.

Bands are evaluated on already rounded values, so a vulnerability of 0.745 rounds to 0.75 and is
``High vulnerability``.  A NULL score falls through to the last label of the vulnerability and
quality bands; the area band has no default and leaves NULL (and codes above 10) unlabelled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .measures import as_col

# Rural-urban commuting area code bands: (inclusive upper bound, label), checked in order.
AREA_BANDS = ((3, "urban"), (6, "suburban"), (10, "rural"))

# Vulnerability percentile bands: (inclusive lower bound, label), checked in order.
VULNERABILITY_BANDS = (
    (0.75, "High vulnerability"),
    (0.50, "Above avg vulnerability"),
    (0.25, "Below avg vulnerability"),
)
VULNERABILITY_DEFAULT = "Low vulnerability"

# Mean star rating bands: (inclusive lower bound, label), checked in order.
QUALITY_BANDS = ((4.5, "Excellent"), (4.0, "Above average"), (3.0, "Average"), (2.0, "Below average"))
QUALITY_DEFAULT = "Poor"


def _lower_bound_band(value: Column, bands, default: str) -> Column:
    expr = None
    for bound, label in bands:
        cond = value >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def area_type(ruca: Column | str) -> Column:
    """``urban`` up to 3, ``suburban`` up to 6, ``rural`` up to 10, else NULL.

    There is no lower bound: a code below 1 is ``urban``.  NULL codes and codes above 10
    (such as the 99 "no data" marker) get NULL.
    """
    r = as_col(ruca)
    expr = None
    for bound, label in AREA_BANDS:
        cond = r <= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def vulnerability_category(score: Column | str) -> Column:
    """Band of a rounded vulnerability percentile; NULL is ``Low vulnerability``."""
    return _lower_bound_band(as_col(score), VULNERABILITY_BANDS, VULNERABILITY_DEFAULT)


def quality_category(rating: Column | str) -> Column:
    """Band of a rounded mean star rating; NULL is ``Poor``."""
    return _lower_bound_band(as_col(rating), QUALITY_BANDS, QUALITY_DEFAULT)


def valid_ruca(ruca: Column | str, lo: int = 1, hi: int = 10) -> Column:
    """True for a non-NULL area code in ``[lo, hi]``."""
    r = as_col(ruca)
    return r.isNotNull() & r.between(lo, hi)
