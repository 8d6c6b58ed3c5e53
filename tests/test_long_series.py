"""Series cut into days give the same Silver as the usual plan."""

from __future__ import annotations

import pytest

from tests import rows
from wattline import runs
from wattline.config import Thresholds
from wattline.operators import clean, detect
from wattline.plans import long_series
from wattline.sources import tables


def same_rows(got, want):
    want = want.select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def by_days(spark, raw, params=Thresholds()):
    folder = tables.new_workspace(spark, "long-series-test")
    return long_series.silver_of_long_series(clean.parse_readings(raw), folder, params)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_equals_the_usual_silver(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    same_rows(by_days(spark, tables.read_table(spark, tables_dir, tables.READINGS)), runs.silver_readings(spark, tables_dir))


def test_what_reaches_over_days(spark):
    """Made-up readings: zeros over midnight, a fill from days ago, days without readings, and a window of an hour."""
    values = ["2", "1", None] + ["n/a"] * 30 + ["0"] * 50 + ["3", "0", "0", "7", "2e9"] + ["0"] * 2
    raw = rows.hourly(spark, values).unionByName(rows.at_hours(spark, [(0, "x"), (23, "0"), (24, "0"), (900, "0")], meter="M2"))
    for params in (Thresholds(), Thresholds(lookback_s=3600)):
        got = by_days(spark, raw, params)
        same_rows(got, detect.detect_anomalies(clean.clean_readings(raw, params), params))
    assert by_days(spark, raw.limit(0)).count() == 0
