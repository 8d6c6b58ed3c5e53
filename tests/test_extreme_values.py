"""Readings far larger or finer than usual keep their part in totals and rules."""

from __future__ import annotations

import pytest

from tests import rows
from wattline.operators import analytics, clean, detect, forecast, models, rollup
from wattline.plans import silver as silver_plan


def silver(spark, values):
    households = rows.households(spark, [("H1", "Oslo", "Villa", "24")])
    return silver_plan.silver_from_raw(rows.hourly(spark, values), households, keep_helpers=True)


def test_a_huge_reading_counts(spark):
    """A day of ordinary readings and one of 1e13 kWh (made up for the test)."""
    s = silver(spark, ["1"] * 23 + ["1e13"]).cache()
    day = rollup.daily_rollup(s).first()
    assert day.total_kwh_daily == 1e13 + 23 and day.peak_hour == 23
    spikes = [r.timestamp.hour for r in s.where("is_spike").collect()]
    assert spikes == [23]


def test_large_values_do_not_stop_the_rules(spark):
    s = silver(spark, ["5e11", "4e11", "1e300", "0.5"] * 60)
    assert s.where("is_deviation is null or is_spike is null").count() == 0
    assert detect.hour_of_week_baseline(s).where("mean > 1e290").count() > 0


def test_tiny_readings_are_no_outage(spark):
    s = silver(spark, ["0.0000001"] * 3 + ["0"] * 3)
    assert [r.is_zero_extended for r in s.orderBy("timestamp").collect()] == [False] * 3 + [True] * 3
    assert rollup.daily_rollup(s).first().total_kwh_daily == pytest.approx(3e-7)


def test_analyses_add_huge_and_tiny_readings(spark):
    """One hour each of 1 kWh, 2e9 kWh and 1e-7 kWh (made up for the test) in every analysis of energy."""
    s = silver(spark, ["1", "2000000000", "0.0000001"]).cache()
    total = 2e9 + 1 + 1e-7
    hourly, daily = rollup.hourly_rollup(s), rollup.daily_rollup(s)
    monthly = rollup.monthly_consumption(daily)
    households = clean.household_dimension(rows.households(spark, [("H1", "Oslo", "Villa", "24")]))
    days = rollup.daily_peak_hour(s)
    assert analytics.city_daily_load(s).first().total_kwh == total
    assert sum(r.kwh for r in analytics.household_hourly_load(s).collect()) == total
    assert analytics.sliding_peak_load(s).where("date = '2026-03-02'").first().peak_kwh == total
    assert {r.total_kwh for r in analytics.city_house_type_cube(s).collect()} == {total}
    shape = analytics.daily_load_shape_matrix(s).first()
    assert shape.hourly_kwh[:3] == [1, 2e9, 1e-7] and shape.total_kwh == total
    assert analytics.peak_demand_city_hour(hourly).first().peak_kwh == 2e9
    assert [r.load_kwh for r in analytics.load_duration_curve(hourly).orderBy("rank").collect()] == [2e9, 1, 1e-7]
    assert sum(r.mean_kwh for r in analytics.house_type_hourly_profile(hourly).collect()) == total
    assert analytics.household_declared_vs_actual(daily, households).first().actual_daily_kwh == total
    assert analytics.top_households_monthly(monthly, households).first().total_kwh_monthly == total
    assert analytics.weekday_weekend_ratio(days).first().weekday_mean == total
    assert sorted(r.median_kwh for r in analytics.typical_day_profile_median(s).collect()) == [1e-7, 1, 2e9]
    assert forecast.exponential_smoothing_forecast(days).first().smoothed == total


def test_change_between_months_with_a_huge_reading(spark):
    """A month of 2e9 kWh followed by one of 3e9 kWh (made up for the test)."""
    s = silver(spark, ["2000000000"] + ["0"] * (24 * 31 - 1) + ["3000000000"])
    monthly = rollup.monthly_consumption(rollup.daily_rollup(s))
    last = analytics.month_over_month_change(monthly).where("month = '2026-04'").first()
    assert (last.prev_kwh, last.change_pct) == (2e9, 50)


def test_short_history_and_single_meter(spark):
    """Fifteen days of one meter are too few to train on; the jobs still answer."""
    s = silver(spark, ["1", "2", "3"] * 120).cache()
    days = models.next_day_load_model(rollup.daily_peak_hour(s)).collect()
    assert days and all(r.predicted is None for r in days)
    assert [r.cluster for r in models.meter_profile_clusters(rollup.hourly_rollup(s)).collect()] == [0]
