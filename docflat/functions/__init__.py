"""Column-level helpers built only from ``pyspark.sql.functions``."""

from docflat.functions.casts import (
    lenient_int,
    digits_long,
    signed_int,
    signed_long,
    four_digit_year,
    short_district,
    point_coordinates,
    two_format_date,
    epoch_to_timestamp,
)
from docflat.functions.text import (
    WHITESPACE,
    strip_ws,
    clean_column_name,
    ev_class,
    is_number_text,
)

__all__ = [
    "lenient_int",
    "digits_long",
    "signed_int",
    "signed_long",
    "four_digit_year",
    "short_district",
    "point_coordinates",
    "two_format_date",
    "epoch_to_timestamp",
    "WHITESPACE",
    "strip_ws",
    "clean_column_name",
    "ev_class",
    "is_number_text",
]
