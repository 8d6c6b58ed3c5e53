"""Wall-clock calendar helpers on zone-less timestamps.

Reading times are local wall-clock values; every helper here works on
``timestamp_ntz`` so no session time zone can shift an hour or a day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_start(col: Column | str) -> Column:
    """The timestamp cut to its whole wall-clock hour (stays ``timestamp_ntz``)."""
    c = _c(col)
    into_hour = F.minute(c).cast("bigint") * 60_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
    return F.timestamp_add("MICROSECOND", -into_hour, c)


def epoch_seconds(col: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of the wall-clock value; a zone-free order key."""
    return F.unix_timestamp(_c(col))


def hour_of_week(col: Column | str) -> Column:
    """0..167 with Sunday 00:00 as 0."""
    c = _c(col)
    return ((F.dayofweek(c) - 1) * 24 + F.hour(c)).cast("int")


def month_key(col: Column | str) -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(_c(col), "yyyy-MM")


def is_weekend(col: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_c(col)).isin(1, 7)
