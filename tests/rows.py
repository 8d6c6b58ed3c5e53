"""Builders for small made-up reading tables used by the edge-case tests."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = (
    "meter_id string, household_id string, timestamp string, units_consumed string, "
    "source_file string, ingested_at timestamp_ntz"
)
HOUSEHOLD_SCHEMA = "household_id string, city string, house_type string, avg_daily_consumption string"

START = dt.datetime(2026, 3, 2, 0, 0, 0)
ARRIVAL = dt.datetime(2026, 6, 1, 0, 0, 0)


def hourly(spark, values, meter="M1", household="H1", start=START, step_hours=1, arrival=ARRIVAL, source="f1"):
    """One meter's readings at consecutive hours; values are the raw strings (None for NULL)."""
    rows = [
        (meter, household, (start + dt.timedelta(hours=i * step_hours)).strftime("%Y-%m-%d %H:%M:%S"), v, source, arrival)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def at_hours(spark, pairs, meter="M1", household="H1", start=START):
    """Readings at given hour offsets: [(hours, value), ...]."""
    rows = [
        (meter, household, (start + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S"), v, "f1", ARRIVAL)
        for h, v in pairs
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def households(spark, rows):
    return spark.createDataFrame(rows, HOUSEHOLD_SCHEMA)
