"""Text normalisation used to match business keys and compare attribute values.

Everything here builds JVM-side Column expressions, so it stays inside
whole-stage code generation and never calls back into Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's ``str.isspace()`` accepts: ASCII blanks, the
# C0 information separators, NEL, no-break space and the Unicode space
# separators. Derived from the rule rather than listed by hand.
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

# Marker stored for a NULL, empty or blank key part.
EMPTY_PART = "EMPTY"

# Separator between the parts of a composite key.
KEY_SEPARATOR = "|"

# A plain decimal number: optional sign, digits with an optional point and an
# optional exponent. A comma is never a decimal point here.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Two numbers closer than this are equal under the tolerant comparison.
NUMERIC_TOLERANCE = 0.000001


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for a non-NULL value that is empty or only white space."""
    s = _col(c).cast("string")
    return s.isNotNull() & (strip(s) == F.lit(""))


def key_part(c: Column | str) -> Column:
    """One normalised key part: EMPTY for NULL or blank, else stripped, lower-cased
    and escaped so that the separator cannot occur inside a part."""
    s = strip(c)
    escaped = F.replace(F.replace(F.lower(s), F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))
    return F.when(s.isNull() | (s == F.lit("")), F.lit(EMPTY_PART)).otherwise(escaped)


def composite_key(columns: list[str]) -> Column:
    """Normalised business key: the key parts joined by a vertical bar."""
    if not columns:
        raise ValueError("a business key needs at least one column")
    return F.concat_ws(KEY_SEPARATOR, *[key_part(c) for c in columns])


def tolerant_equal(left: Column | str, right: Column | str) -> Column:
    """Attribute equality that forgives case, surrounding white space and tiny
    numeric differences.

    Two NULLs are equal and a NULL never equals a value. Identical values are
    equal. Two plain decimal numbers are equal when they differ by less than
    ``NUMERIC_TOLERANCE``. Otherwise the stripped, lower-cased texts decide.
    The result is never NULL.
    """
    a = _col(left).cast("string")
    b = _col(right).cast("string")
    sa, sb = strip(a), strip(b)
    numeric = (
        sa.rlike(PLAIN_NUMBER)
        & sb.rlike(PLAIN_NUMBER)
        & (F.abs(sa.try_cast("double") - sb.try_cast("double")) < F.lit(NUMERIC_TOLERANCE))
    )
    return (
        F.when(a.isNull() & b.isNull(), F.lit(True))
        .when(a.isNull() | b.isNull(), F.lit(False))
        .when(a == b, F.lit(True))
        .when(numeric, F.lit(True))
        .otherwise(F.lower(sa) == F.lower(sb))
    )


def all_true(conditions: list[Column]) -> Column:
    """Conjunction of conditions; true for an empty list."""
    return reduce(lambda x, y: x & y, conditions, F.lit(True))
