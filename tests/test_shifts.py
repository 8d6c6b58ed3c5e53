"""Level shifts in made-up daily totals."""

from __future__ import annotations

import datetime as dt

import pytest

from wattline.operators import shifts

START = dt.date(2026, 3, 2)


def test_steps_ties_and_short_series(spark):
    series = {
        "step": [10.0] * 20 + [4.0] * 15,
        "huge": [1.0] * 14 + [2e9] * 16,
        "tie": [1.0] * 14 + [7.0, 7.0] + [1.0] * 14,
        "flat": [3.0] * 40,
        "short": [1.0] * 13 + [9.0] * 14,
    }
    rows = [(m, START + dt.timedelta(days=i), x) for m, xs in series.items() for i, x in enumerate(xs)]
    daily = spark.createDataFrame(rows, "meter_id string, date date, total_kwh double")
    got = {r.meter_id: r for r in shifts.level_shifts(daily).collect()}
    assert set(got) == {"step", "huge", "tie"}
    step, huge = got["step"], got["huge"]
    assert (step.days_before, step.days_after, step.before_kwh, step.after_kwh) == (20, 15, 10.0, 4.0)
    assert step.shifted_on == START + dt.timedelta(days=20) and step.explained == 1.0
    assert huge.days_before == 14 and huge.explained == pytest.approx(1.0)
    assert got["tie"].days_before == 14  # 16 days before would do as well
