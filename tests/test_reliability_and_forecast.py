"""Supply reliability and the week-ahead load."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.compare import assert_same_rows, duck
from wattline import runs
from wattline.config import DEFAULT
from wattline.operators import analytics, detect, forecast
from wattline.operators.duckdb_sql import SUPPLY_RELIABILITY_SQL
from wattline.plans import silver as silver_plan

HOUSES = [("H1", "Oslo", "Villa", "24"), ("H2", None, "Villa", "24")]


def silver(spark, raw):
    return silver_plan.silver_from_raw(raw, rows.households(spark, HOUSES), keep_helpers=True)


def test_a_gap_ends_an_outage(spark):
    """Zeros at hours 0-2, then 4-5 after a gap, then 6-7 at half-hour steps (made up for the test)."""
    hours = [(0, "0"), (1, "0"), (2, "0"), (4, "0"), (5, "0"), (8, "1"), (9, "0"), (9.5, "0"), (10, "0"), (10.5, "0")]
    s = silver(spark, rows.at_hours(spark, hours).unionByName(rows.at_hours(spark, [(0, "5")], "M2", "H2"))).cache()
    found = {r.city: r for r in analytics.supply_reliability_indices(s).collect()}
    assert found["Oslo"][2:] == (1, 2, 5, 2.0, 5.0, 2.5)
    assert found[None][2:] == (1, 0, 0, 0.0, 0.0, None)
    assert [r.readings for r in detect.extended_zero_runs(s).orderBy("run_start").collect()] == [5, 4]
    gapped = replace(DEFAULT, zero_run_max_gap_s=3600)
    flagged = detect.zero_extended_flags(s.drop("is_zero_extended"), gapped).where("is_zero_extended")
    assert flagged.count() == 7


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_reliability_matches_duckdb_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(runs.supply_reliability_indices(spark, tables_dir), duck(tables_dir, SUPPLY_RELIABILITY_SQL))


def test_forecast_is_the_median_of_the_same_hours(spark):
    """Three weeks that differ by level, with one spike (made up for the test), and a city that began yesterday."""
    values = [str(week + 1 + hour % 24) for week in range(3) for hour in range(168)]
    values[5] = "900"
    new = rows.hourly(spark, ["2", "4"] * 12, "M2", "H2", start=rows.START + dt.timedelta(days=20))
    s = silver(spark, rows.hourly(spark, values).unionByName(new))
    out = forecast.week_ahead_city_load(s).orderBy("hour_start").collect()
    assert len(out) == 2 * 336 and all(r.forecast_kwh >= 0 for r in out)
    oslo, unnamed = ([r for r in out if r.city == c] for c in ("Oslo", None))
    for k, r in enumerate(oslo):
        assert r.hour_start == rows.START + dt.timedelta(days=14, hours=k) and r.is_backtest == (k < 168)
        own = sorted(float(values[h]) for h in range(k % 168, 336 if k < 168 else 504, 168))
        assert r.forecast_kwh == (own[(len(own) - 1) // 2] + own[len(own) // 2]) / 2
        assert r.actual_kwh == (float(values[336 + k]) if k < 168 else None)
    assert {r.forecast_kwh for r in unnamed if r.is_backtest} == {0} and {r.forecast_kwh for r in unnamed[168:312]} == {3}
    assert sum(r.actual_kwh for r in unnamed[:168]) == 72


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd_dir"])
def test_backtest_beats_repeating_last_week(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    out = runs.week_ahead_city_load(spark, tables_dir)
    backtest = out.where("is_backtest").toPandas()
    loads = runs.silver_readings(spark, tables_dir).groupBy("city", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour_start"))
    loads = loads.agg(F.sum("units_consumed").alias("last_week")).toPandas()
    loads["hour_start"] += dt.timedelta(hours=168)
    both = backtest.merge(loads, "left", ["city", "hour_start"]).fillna({"last_week": 0})
    assert len(both) == len(backtest)
    ours, naive = ((both.actual_kwh - both[c]).abs().sum() for c in ("forecast_kwh", "last_week"))
    assert ours < naive
