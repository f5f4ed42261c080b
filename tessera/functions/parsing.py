"""Typed reading of text fields as they arrive from CSV, TSV and JSON.

Every function here is a pure Column expression built from Spark's own
functions, so it stays inside whole-stage code generation and behaves the
same whether ANSI mode is on or off: unreadable text becomes NULL through
a pattern check followed by ``try_cast``, never through an exception.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A whole number, optionally followed by a decimal point and zeros ("12", "12.0").
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?\z"
# A plain decimal number: digits with an optional fraction, no exponent or symbol.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Year-month-day at the start of the text, then the end, or a space or 'T' and more.
ORDER_DATE = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?\z"
# Exactly yyyy-mm-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Decimal type used for quantities read from text; wide enough that the
# product with a decimal(13,4) price stays exact.
QUANTITY_TYPE = DecimalType(24, 8)

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text with surrounding spaces removed (other whitespace is kept)."""
    return F.trim(_col(c))


def text_to_int(c: Column | str) -> Column:
    """Identifier text to int: ' 12 ' and '12.0' give 12; '3.7', 'n/a', '' give NULL.

    A whole number that does not fit in 32 bits is NULL as well.
    """
    t = trimmed(c)
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(WHOLE_NUMBER), digits.try_cast("int"))


def text_to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Plain decimal text to ``decimal(precision, scale)``, rounding half up.

    Currency signs, letters, exponents and empty text give NULL, as does a
    value too large for the type.
    """
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast(DecimalType(precision, scale)))


def text_to_number(c: Column | str) -> Column:
    """Quantity text to an exact decimal ('3', ' 3.5' are read; 'n/a' is NULL)."""
    return text_to_decimal(c, QUANTITY_TYPE.precision, QUANTITY_TYPE.scale)


def text_to_double(c: Column | str, trim: bool = True) -> Column:
    """Decimal text to double; NULL when the text is not a plain decimal number."""
    t = trimmed(c) if trim else _col(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def quantity_times_price(quantity: Column | str, price: Column | str) -> Column:
    """Quantity text times a decimal price, as double: exact up to 16 digits before and 8 after the point."""
    q, p = trimmed(quantity), _col(price)
    exact = (text_to_number(q) * p).cast("double")
    return F.when(q.rlike(r"^[+-]?[0-9]{0,16}(\.[0-9]{0,8}0*)?\z"), exact).otherwise(text_to_double(q) * p.cast("double"))


def parse_flagged_decimal(c: Column | str, precision: int = 4, scale: int = 2) -> Column:
    """Statistical cell text such as '15.6 p' to a decimal.

    Lower-case flag letters a-z are deleted first; whatever is left must be a
    plain decimal number (spaces around it ignored) that fits the type, so an
    upper-case flag, ':' or a value of 100 or more with the default type is NULL.
    """
    return text_to_decimal(F.regexp_replace(_col(c), "[a-z]", ""), precision, scale)


def parse_order_date(c: Column | str) -> Column:
    """Date text that starts with year-month-day to a date.

    Accepts '2023-04-05', '2023-4-5', '2023-04-05 10:00:00' and
    '2023-04-05T10:00'; day-first forms, empty text and impossible dates
    such as '2023-02-30' give NULL.
    """
    c = _col(c)
    year = F.regexp_extract(c, ORDER_DATE, 1)
    month = F.lpad(F.regexp_extract(c, ORDER_DATE, 2), 2, "0")
    day = F.lpad(F.regexp_extract(c, ORDER_DATE, 3), 2, "0")
    return F.when(c.rlike(ORDER_DATE), F.concat_ws("-", year, month, day).try_cast("date"))


def parse_iso_date(c: Column | str) -> Column:
    """Exactly 'yyyy-mm-dd' text to a date; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def calendar_parts(df: DataFrame, date_col: str, month: str = "Month", quarter: str | None = "Quarter",
                   year: str = "Year") -> DataFrame:
    """Adds calendar month, quarter and year columns of ``date_col``; NULL with the date."""
    d = F.col(date_col)
    cols = {month: F.month(d), year: F.year(d)}
    if quarter:
        cols[quarter] = F.quarter(d)
    return df.withColumns(cols)


def split_part_at(c: Column | str, sep: str, index: int) -> Column:
    """Zero-based piece of a separated key; NULL when the piece does not exist."""
    return F.get(F.split(_col(c), sep), index)


def strip_pattern(c: Column | str, pattern: str) -> Column:
    """Removes every match of a regular expression, not only a prefix."""
    return F.regexp_replace(_col(c), pattern, "")


def unpack_array(df: DataFrame, col: str, names: list[str]) -> DataFrame:
    """Array positions to named columns (position i becomes ``names[i]``; missing is NULL)."""
    arr = F.col(col)
    return df.withColumns({name: F.get(arr, i) for i, name in enumerate(names)})
