"""Lenient text-to-value conversions that return NULL instead of failing.

Record cells are stored as text exactly as the export wrote them.  These
helpers type them at query time with built-in expressions, so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docflat.functions.text import NUMBER_PATTERN, _col, strip_ws

def lenient_int(c) -> Column:
    """Whole number a text denotes, truncated toward zero; NULL when not a plain number or out of INT range.

    ``' 12 '`` gives 12, ``'37.5'`` gives 37, ``'-5'`` gives -5; ``'1e2'``, ``'n/a'``,
    ``''`` and ``'2147483648'`` give NULL.
    """
    t = strip_ws(c)
    # Truncation toward zero drops the point and what follows; ".5" has no whole digits and gives 0.
    whole = F.when(t.rlike("^[+-]?[.]"), F.lit(0)).otherwise(F.regexp_replace(t, "[.].*", "").try_cast("int"))
    return F.when(t.rlike(NUMBER_PATTERN), whole)


def _digits(c, pattern: str, type_name: str) -> Column:
    t = strip_ws(c)
    return F.when(t.rlike(pattern), t.try_cast(type_name))


def digits_long(c) -> Column:
    """BIGINT of a trimmed text made only of ASCII digits, else NULL."""
    return _digits(c, r"^[0-9]+$", "bigint")


def signed_long(c) -> Column:
    """BIGINT of a trimmed text of an optional minus and ASCII digits, else NULL."""
    return _digits(c, r"^-?[0-9]+$", "bigint")


def signed_int(c) -> Column:
    """INT of a trimmed text of an optional minus and ASCII digits, else NULL."""
    return _digits(c, r"^-?[0-9]+$", "int")


def four_digit_year(c) -> Column:
    """INT of a trimmed text of exactly four ASCII digits, else NULL."""
    return _digits(c, r"^[0-9]{4}$", "int")


def short_district(c) -> Column:
    """INT of a trimmed text of one to three ASCII digits, else NULL."""
    return _digits(c, r"^[0-9]{1,3}$", "int")


_POINT = r"^POINT \((-?[0-9]+(?:[.][0-9]+)?) (-?[0-9]+(?:[.][0-9]+)?)\)\z"


def point_coordinates(c) -> tuple[Column, Column]:
    """(longitude, latitude) doubles from text of the exact form ``POINT (<lon> <lat>)``."""
    t = _col(c)
    ok = t.rlike(_POINT)
    lon = F.when(ok, F.regexp_extract(t, _POINT, 1).try_cast("double"))
    lat = F.when(ok, F.regexp_extract(t, _POINT, 2).try_cast("double"))
    return lon, lat


def two_format_date(c) -> Column:
    """DATE from text that is exactly ``YYYY-MM-DD`` or ``MM/DD/YYYY`` and names a real day, else NULL."""
    t = _col(c)
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))
    us = F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(t, "MM/dd/yyyy"))
    return F.coalesce(iso, us)


def epoch_to_timestamp(c) -> Column:
    """TIMESTAMP of whole epoch seconds (an instant, shown in the session time zone)."""
    return F.timestamp_seconds(_col(c))
