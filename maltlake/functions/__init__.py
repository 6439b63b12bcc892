"""Column expressions shared by the operators: all built-in Spark functions, JVM-side."""

from maltlake.functions.text import (
    blank_to_null,
    clean_text,
    digits_only,
    is_blank,
    is_padded,
    strip_text,
    strip_whitespace,
    trim_spaces,
)
from maltlake.functions.coords import (
    haversine_km,
    is_decimal_numeral,
    parse_coordinate,
    usable_position,
)

__all__ = [
    "blank_to_null", "clean_text", "digits_only", "is_blank", "is_padded", "strip_text",
    "strip_whitespace", "trim_spaces", "haversine_km", "is_decimal_numeral",
    "parse_coordinate", "usable_position",
]
