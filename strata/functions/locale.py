"""Parsing of locale-formatted text: day-first dates and decimal-comma numbers.

Extracts deliver money, quantities and coordinates as text such as ``1234,56``
and dates as ``DD.MM.YYYY``. These expressions turn them into typed values and
report which values fail, without raising, so that a load can route bad rows
to a reject table instead of stopping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import strip

# Day and month with one or two digits, a four-digit year.
DAY_FIRST_DATE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"

# An optionally signed decimal number with a point (commas already replaced).
SIGNED_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

MEASURE_TYPE = "decimal(18,4)"
COORDINATE_TYPE = "decimal(18,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_date(c: Column | str) -> Column:
    """``d.M.yyyy`` text to a date; NULL for NULL or for text that is not a real
    calendar date (``30.02.2024``)."""
    s = _col(c)
    return F.when(s.rlike(DAY_FIRST_DATE), F.try_to_date(s, "d.M.yyyy"))


def date_fails(c: Column | str) -> Column:
    """True when a non-NULL date text does not parse."""
    s = _col(c)
    return s.isNotNull() & parse_day_first_date(s).isNull()


def _decimal_text(c: Column) -> Column:
    return strip(F.replace(c.cast("string"), F.lit(","), F.lit(".")))


def parse_decimal(c: Column | str, data_type: str = MEASURE_TYPE) -> Column:
    """Decimal-comma text to a decimal, rounded half away from zero.

    Integers convert directly. Text has every comma replaced by a point and,
    ignoring surrounding white space, must be an optionally signed decimal
    number that fits the target type. Anything else (empty text, thousands
    separators, error texts) gives NULL; see ``decimal_fails``.
    """
    s = _col(c)
    text = _decimal_text(s)
    return F.when(text.rlike(SIGNED_DECIMAL), text.try_cast(data_type))


def decimal_fails(c: Column | str, data_type: str = MEASURE_TYPE) -> Column:
    """True when a non-NULL value does not parse as ``parse_decimal`` requires."""
    s = _col(c)
    return s.isNotNull() & parse_decimal(s, data_type).isNull()


def parse_coordinate(c: Column | str) -> Column:
    """Latitude or longitude text: NULL and empty text give NULL; commas become
    points and the value is rounded half away from zero to six decimals."""
    s = _col(c)
    return F.when(s.isNull() | (s == F.lit("")), F.lit(None).cast(COORDINATE_TYPE)).otherwise(
        parse_decimal(s, COORDINATE_TYPE)
    )


def integer_to_decimal(c: Column | str, data_type: str = MEASURE_TYPE) -> Column:
    return _col(c).cast(data_type)
