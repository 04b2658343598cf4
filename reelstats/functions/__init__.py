"""Column-level helpers built from Spark's built-in expressions."""

from reelstats.functions.columns import (
    MONTH_ABBREVIATIONS,
    month_of,
    parse_timestamp,
    round_scaled,
    split_literal,
    strip_year,
    to_double,
    to_integer,
    to_text,
    trailing_year,
    trim_spaces,
    year_count,
    year_of,
)

__all__ = [
    "MONTH_ABBREVIATIONS", "month_of", "parse_timestamp", "round_scaled",
    "split_literal", "strip_year", "to_double", "to_integer", "to_text", "trailing_year",
    "trim_spaces", "year_count", "year_of",
]
