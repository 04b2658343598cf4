"""Column helpers: lenient conversions, title parsing, dates and rounding.

Every helper maps Columns to a Column built from Spark's own expressions, so
it runs inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# The exact time shapes accepted by the rating exports: date and time with
# two-digit fields, a space between them, whole seconds, and an optional UTC
# offset written +HH:MM, +HHMM or +HH (either sign).
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([+-]\d{2}(:?\d{2})?)?\z"

# A decimal number with optional sign, fraction and surrounding spaces.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"

# The first parenthesised four-digit number of a title, and everything before it.
FIRST_YEAR = r"(?s)^(.*?)\(\d{4}\)"

# A parenthesised four-digit year closing the title, optionally followed by
# ASCII white space only.
TRAILING_YEAR = r"\((\d{4})\)\s*\z"

# Space separators (Unicode category Zs, which includes the no-break space)
# at either end of the text. Tabs and line breaks are not space separators.
EDGE_SPACES = r"\A\p{Zs}+|\p{Zs}+\z"

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_integer(c: Column | str, source_type: DataType | None = None,
               target: str = "bigint") -> Column:
    """Lenient integer conversion; malformed or overflowing input gives NULL.

    Text may carry surrounding spaces, a sign and a fraction; the number is
    rounded half away from zero (``' 42'`` and ``'42.0'`` give 42). Numbers of
    another width are narrowed with a checked cast.
    """
    c = _col(c)
    if source_type is None or isinstance(source_type, StringType):
        valid = c.rlike(DECIMAL_TEXT)
        return F.when(valid, F.trim(c).try_cast("decimal(38,0)").try_cast(target))
    return c.try_cast(target)


def to_double(c: Column | str, source_type: DataType | None = None) -> Column:
    """Lenient double conversion: only plain decimal text is read."""
    c = _col(c)
    if source_type is None or isinstance(source_type, StringType):
        return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))
    if isinstance(source_type, NumericType):
        return c.cast("double")
    return c.try_cast("double")


def to_text(c: Column | str) -> Column:
    """Render any column as text."""
    return _col(c).cast("string")


def parse_timestamp(c: Column | str) -> Column:
    """Parse export time text to a UTC instant; anything else gives NULL.

    Text without an offset is taken as UTC. Impossible dates such as 30 February
    give NULL. Every rating passes through here: with its shape checked, a cast
    reads the text, which is faster than parsing by a pattern.
    """
    t = to_text(c)
    length = F.length(t)
    text = (F.when(length == 19, F.concat(t, F.lit("Z")))
            .when(length == 22, F.concat(t, F.lit(":00")))
            .when(length == 24, F.concat(F.substring(t, 1, 22), F.lit(":"), F.substring(t, 23, 2)))
            .otherwise(t))
    return F.when(t.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp"))


def trim_spaces(c: Column | str) -> Column:
    """Strip space separators, including no-break spaces, at both ends."""
    return F.regexp_replace(_col(c), EDGE_SPACES, "")


def strip_year(c: Column | str) -> Column:
    """Remove only the first parenthesised four-digit number, wherever it is."""
    return F.regexp_replace(_col(c), FIRST_YEAR, "$1")


def trailing_year(c: Column | str) -> Column:
    """The year in parentheses that ends the text, else NULL."""
    return F.regexp_extract(_col(c), TRAILING_YEAR, 1).try_cast("int")


def year_count(c: Column | str) -> Column:
    """How many parenthesised four-digit numbers the text holds."""
    return F.size(F.regexp_extract_all(_col(c), F.lit(r"\(\d{4}\)"), 0))


def split_literal(c: Column | str, sep: str = "|") -> Column:
    """Split on a literal separator, keeping empty tokens untrimmed."""
    return F.split(_col(c), re.escape(sep), -1)


def year_of(c: Column | str) -> Column:
    """Calendar year as a 64-bit integer (session time zone)."""
    return F.year(_col(c)).cast("bigint")


def month_of(c: Column | str) -> Column:
    """Calendar month number 1 to 12 as a 64-bit integer."""
    return F.month(_col(c)).cast("bigint")


def round_scaled(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero on the double's exact binary value.

    ``round(x * 100) / 100`` looks at the stored double, so a mean of 4.975
    held just below it gives 4.97. Spark's ``round(x, 2)`` goes through a
    decimal and would give 4.98.
    """
    scale = float(10 ** places)
    return F.round(_col(c) * F.lit(scale)) / F.lit(scale)
