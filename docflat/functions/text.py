"""Text predicates and normalisations used by the registry queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\u000b\f\r"

# A decimal number as text: optional sign, digits with an optional fraction,
# or a point followed by digits.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Text a number-typed column should hold: optional sign, digits, optional fraction.
DECLARED_NUMBER_PATTERN = r"^[+-]?[0-9]+([.][0-9]*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing ASCII white space (Spark's trim only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_column_name(c) -> Column:
    """Replace every run of characters other than ASCII letters, digits and ``_`` by one ``_``."""
    return F.regexp_replace(_col(c), r"[^A-Za-z0-9_]+", "_")


def is_number_text(c) -> Column:
    """True when the text, trimmed of ASCII white space, is a plain decimal number."""
    return strip_ws(c).rlike(NUMBER_PATTERN)


def ev_class(c) -> Column:
    """'PHEV' or 'BEV' by a case-insensitive look at the vehicle type, else 'unknown'."""
    t = F.lower(_col(c))
    return (
        F.when(t.contains("phev"), F.lit("PHEV"))
        .when(t.contains("bev"), F.lit("BEV"))
        .otherwise(F.lit("unknown"))
    )
