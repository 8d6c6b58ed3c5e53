"""Strict parsers for the raw string fields of a reading.

All of them are built from Spark's built-in expressions, so they run inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted reading-time form: yyyy-MM-dd HH:mm:ss with ASCII digits.
WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A decimal number in plain or exponent notation, ASCII digits only, blanks around it allowed.
NUMBER_PATTERN = r"^[ \t]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"
# Non-finite spellings, any letter case.
NAN_PATTERN = r"(?i)^[ \t]*[+-]?nan[ \t]*\z"
POS_INF_PATTERN = r"(?i)^[ \t]*[+]?inf(inity)?[ \t]*\z"
NEG_INF_PATTERN = r"(?i)^[ \t]*-inf(inity)?[ \t]*\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_wallclock(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` to a zone-less timestamp; anything else is NULL.

    The pattern check rejects leading blanks, a ``T`` separator and short
    fields; the cast then rejects impossible dates and hour 24.
    """
    c = _c(col)
    return F.when(c.rlike(WALLCLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def parse_number(col: Column | str) -> Column:
    """Read a decimal number; NaN and infinities (any sign, any case) are kept as such.

    Empty strings, NULL and any other text give NULL.  Text that passes the
    strict pattern is cast directly (the cast itself drops surrounding blanks);
    the non-finite spellings are only tried on the rare rows that fail it.
    """
    t = _c(col)
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(t.rlike(POS_INF_PATTERN), F.lit(float("inf")))
        .when(t.rlike(NEG_INF_PATTERN), F.lit(float("-inf")))
    )


def parse_plain_number(col: Column | str) -> Column:
    """Read a finite decimal number only; text, NaN and infinities give NULL."""
    t = _c(col)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_finite_non_negative(col: Column | str) -> Column:
    """True for a finite value at least 0; false for NULL, NaN, infinities and negatives."""
    c = _c(col)
    return F.coalesce(
        (c >= 0) & ~F.isnan(c) & (c != float("inf")),
        F.lit(False),
    )
