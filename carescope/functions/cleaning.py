"""Cleaning rules for the raw public releases, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .measures import as_col

# Marker the vulnerability release uses for a missing measure.
MISSING_MARKER = -999

# Star ratings that count as numeric after trimming.
RATING_DIGITS = ("1", "2", "3", "4", "5")


def null_sentinel(c: Column | str, sentinel: int = MISSING_MARKER) -> Column:
    """NULL where the value equals ``sentinel`` exactly, else the value (-998.9 and 0 stay)."""
    return F.nullif(as_col(c), F.lit(sentinel))


def clean_state(c: Column | str) -> Column:
    """State code with surrounding blanks removed and letters upper-cased."""
    return F.upper(F.trim(as_col(c)))


def is_numeric_rating(c: Column | str) -> Column:
    """True when the rating text without surrounding white space is one of the digits 1-5 (NULL text is not)."""
    return F.coalesce(F.btrim(as_col(c), F.lit(" \t\n\x0b\f\r")).isin(*RATING_DIGITS), F.lit(False))


def parse_rating(c: Column | str) -> Column:
    """Star rating as an integer 1-5, NULL for ``Not Available`` or any other text."""
    t = F.trim(as_col(c))
    return F.when(t.isin(*RATING_DIGITS), t.cast("int"))


def normalize_name(c: Column | str) -> Column:
    """Name compared across datasets: trimmed, upper-cased, runs of blanks collapsed to one."""
    return F.regexp_replace(F.upper(F.trim(as_col(c))), " +", " ")
