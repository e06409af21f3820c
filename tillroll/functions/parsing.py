"""Column expressions that read the raw text of the retail sources.

Every reader is a plain Spark expression: it stays inside whole-stage code
generation, never throws under ANSI mode and gives NULL for text it cannot
read, so a bad value drops out of gold instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around raw text before it is read: space, tab,
# line feed, carriage return, vertical tab and form feed.
WHITESPACE = " \t\n\r\u000b\u000c"

_WHOLE_TEXT = r"^[+-]?\d+$"
_FRACTION_TEXT = r"^[+-]?\d+\.\d+$"
_DOUBLE_TEXT = r"(?i)^[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?$"
_TIME_TEXT = r"([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d([.,]\d+)?)?\s*(Z|UTC|[+-]\d{2}:?\d{2})?"
_DATE_TEXT = rf"^(\d{{4}}-\d{{1,2}}-\d{{1,2}})([ T]{_TIME_TEXT})?$"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """An empty string becomes NULL; every other value is kept as it is."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def trim_whitespace(c: Column | str) -> Column:
    """Removes outer white space (spaces, tabs and line breaks)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def read_integer(c: Column | str) -> Column:
    """Reads text as a 64-bit integer the lenient way the retail job expects.

    Outer white space is ignored; an optional sign, digits and an optional
    point with digits after it (dropped toward zero) are accepted. Anything else, and values
    outside 64 bits, give NULL. The digits are cast directly to a long, so
    ids above 2^53 keep every digit.
    """
    text = trim_whitespace(_col(c).cast("string"))
    digits = F.when(text.rlike(_WHOLE_TEXT), text).when(
        text.rlike(_FRACTION_TEXT), F.substring_index(text, ".", 1)
    )
    return digits.try_cast("bigint")


def read_double(c: Column | str) -> Column:
    """Reads trimmed decimal text (sign, digits, point, exponent) as a double.

    `NaN` and `Infinity` without a sign, in any case, read as those values;
    thousands separators, other words and empty text give NULL.
    """
    text = trim_whitespace(_col(c).cast("string"))
    return (
        F.when(text.rlike(_DOUBLE_TEXT), text.try_cast("double"))
        .when(F.lower(text) == "nan", F.lit(float("nan")))
        .when(F.lower(text) == "infinity", F.lit(float("inf")))
    )


def read_date(c: Column | str) -> Column:
    """Reads trimmed `yyyy-M-d` text as a date; a trailing time of day is ignored.

    Dates that do not exist in the calendar and every other form give NULL.
    """
    text = trim_whitespace(_col(c).cast("string"))
    day = F.regexp_extract(text, _DATE_TEXT, 1)
    return F.when(day != F.lit(""), day.try_cast("date"))


def epoch_seconds_to_date(seconds: Column | str) -> Column:
    """UTC calendar date of a count of Unix seconds, whatever the session time zone."""
    seconds = _col(seconds)
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(days.try_cast("int"))


def tidy_name(c: Column | str) -> Column:
    """Outer spaces removed, then every space-separated word capitalised.

    Only spaces start a word, so `O'NEIL,  MARY-ANN` becomes `O'neil,  Mary-ann`
    and tabs and doubled inner spaces stay.
    """
    return F.initcap(F.trim(_col(c)))


def month_label(d: Column | str) -> Column:
    """Two-digit month text, `01` to `12`."""
    return F.date_format(_col(d), "MM")


def price_per_unit(price: Column | str, units: Column | str) -> Column:
    """Price divided by units, rounded half away from zero to 2 decimals; NULL for 0 units."""
    return F.round(F.try_divide(_col(price), _col(units)), 2)


def large_order_flag(line_items: Column | str, above: int = 2) -> Column:
    """True when the line-item count reads as an integer above `above`; never NULL."""
    return F.coalesce(read_integer(line_items) > F.lit(above), F.lit(False))
