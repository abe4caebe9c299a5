"""Comparison keys for codes and blank tests.

The source database compares codes case-insensitively and ignores trailing
spaces, and its stored codes carry stray padding.  Codes are therefore
compared through :func:`code_key`, while the stored value is what reports show.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_key(col: Column | str) -> Column:
    """Trimmed, upper-cased form of a code, used only for comparisons."""
    return F.upper(F.trim(_c(col)))


def blank_to_null(col: Column | str) -> Column:
    """NULL for a NULL, empty or all-space string, else the trimmed value."""
    trimmed = F.trim(_c(col))
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)


def is_blank(col: Column | str) -> Column:
    """True for an empty or all-space string (trailing spaces are ignored); NULL stays NULL."""
    return F.rtrim(_c(col)) == F.lit("")


def number_key(col: Column | str) -> Column:
    """A numeric code as the text key used by the code lookups."""
    return F.trim(_c(col).cast("string"))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
