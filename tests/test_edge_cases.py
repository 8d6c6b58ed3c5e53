"""Hand-computed edge cases of the cleaning, detection, rollup and alert rules.

All readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import ARRIVAL, RAW_SCHEMA, at_hours, households, hourly
from wattline.config import DEFAULT
from wattline.operators import clean, detect, rollup
from wattline.plans import silver as silver_plan


def cleaned(raw):
    return clean.clean_readings(raw, DEFAULT).orderBy("timestamp")


def col(df, name):
    return [r[name] for r in df.orderBy("timestamp").collect()]


def test_parse_rejects_malformed_times_and_reads_numbers(spark):
    rows = [
        ("M1", "H1", "2026-03-05 10:00:00", " 1.5 ", "f", ARRIVAL),
        ("M1", "H1", "2026-03-05T11:00:00", "1", "f", ARRIVAL),
        ("M1", "H1", " 2026-03-05 12:00:00", "1", "f", ARRIVAL),
        ("M1", "H1", "2026-02-30 10:00:00", "1", "f", ARRIVAL),
        ("M1", "H1", "2026-04-01 24:00:00", "1", "f", ARRIVAL),
        ("M1", "H1", "05/03/2026 10:00", "1", "f", ARRIVAL),
        ("M1", "H1", "2026-03-05 13:00:00", "1e-3", "f", ARRIVAL),
        ("M1", "H1", "2026-03-05 14:00:00", "-Infinity", "f", ARRIVAL),
        ("M1", "H1", "2026-03-05 15:00:00", "1.2.3", "f", ARRIVAL),
        ("M1", None, "2026-03-05 16:00:00", "1", "f", ARRIVAL),
        (None, "H1", "2026-03-05 17:00:00", "1", "f", ARRIVAL),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    parsed = clean.parse_readings(raw).orderBy("timestamp").collect()
    assert [r.timestamp.hour for r in parsed] == [10, 13, 14, 15]
    assert parsed[0].units_consumed_raw == 1.5
    assert parsed[1].units_consumed_raw == 0.001
    assert parsed[2].units_consumed_raw == float("-inf")
    assert parsed[3].units_consumed_raw is None
    reasons = sorted(r.reason for r in clean.rejected_rows(raw).collect())
    assert reasons == ["bad_timestamp"] * 5 + ["missing_household_id", "missing_meter_id"]


def test_fill_replaces_invalid_by_last_valid(spark):
    out = cleaned(hourly(spark, ["1", None, "-2", "junk", "3"]))
    assert col(out, "units_consumed") == [1.0, 1.0, 1.0, 1.0, 3.0]
    assert col(out, "is_imputed") == [False, True, True, True, False]
    assert col(out, "is_valid") == [True, False, False, False, True]


def test_non_finite_values_are_invalid_and_filled(spark):
    assert col(cleaned(hourly(spark, ["1", "NaN", "inf"])), "units_consumed") == [1.0, 1.0, 1.0]


def test_later_invalid_copy_wins_and_is_filled(spark):
    first = hourly(spark, ["4", "5"], arrival=dt.datetime(2026, 4, 1))
    resent = at_hours(spark, [(1, None)]).withColumn("ingested_at", F.lit(dt.datetime(2026, 4, 2)).cast("timestamp_ntz"))
    out = cleaned(first.unionByName(resent))
    assert col(out, "units_consumed_raw") == [4.0, None]
    assert col(out, "units_consumed") == [4.0, 4.0]


def test_tied_copies_keep_the_larger_value(spark):
    raw = at_hours(spark, [(0, "5"), (0, None), (0, "NaN")])
    kept = clean.dedup_latest(clean.parse_readings(raw)).collect()
    assert len(kept) == 1 and kept[0].units_consumed_raw != kept[0].units_consumed_raw  # NaN ranks highest
    raw = at_hours(spark, [(0, "5"), (0, None)])
    assert clean.dedup_latest(clean.parse_readings(raw)).first().units_consumed_raw == 5.0


def test_spike_threshold_is_strict(spark):
    def spikes(values):
        return col(detect.spike_flags(detect.rolling_window_stats(cleaned(hourly(spark, values)))), "is_spike")

    assert spikes(["1", "1", "3"]) == [False, False, False]
    assert spikes(["1", "1", "3.001"]) == [False, False, True]


def test_rolling_window_is_time_based_and_excludes_the_reading(spark):
    out = detect.rolling_window_stats(cleaned(at_hours(spark, [(0, "1"), (168, "2"), (169, "3")])))
    assert col(out, "rolling_avg_7d") == [None, 1.0, 2.0]
    assert col(out, "readings_in_window") == [0, 1, 1]


def test_zero_runs_count_readings_not_hours(spark):
    flagged = detect.zero_extended_flags(cleaned(hourly(spark, ["1", "0", "0", "1", "0", "0", "0"])))
    assert col(flagged, "is_zero_extended") == [False, False, False, False, True, True, True]
    over_gap = detect.zero_extended_flags(cleaned(at_hours(spark, [(0, "0"), (1, "0"), (50, "0")])))
    assert col(over_gap, "is_zero_extended") == [True, True, True]
    runs = detect.extended_zero_runs(cleaned(hourly(spark, ["1", "0", "0", "0", "2"]))).collect()
    assert len(runs) == 1 and runs[0].readings == 3


def weekly(spark, values):
    return at_hours(spark, [(168 * i, v) for i, v in enumerate(values)])


def test_flat_series_never_deviates(spark):
    assert not any(col(detect.deviation_flags(cleaned(weekly(spark, ["2"] * 6))), "is_deviation"))


def test_peak_tie_goes_to_earliest_hour(spark):
    vals = ["1"] * 24
    vals[8] = vals[20] = "5"
    daily = rollup.daily_peak_hour(cleaned(hourly(spark, vals))).first()
    assert daily.peak_hour == 8 and daily.peak_kwh == 5.0


def test_moving_average_uses_rows(spark):
    days = [(24 * i, str(i + 1)) for i in range(8)]
    raw = at_hours(spark, days)
    s = silver_plan.silver_from_raw(raw, households(spark, []), keep_helpers=True)
    daily = rollup.daily_rollup(s)
    trends = rollup.consumption_trends(daily, rollup.meter_attributes(s)).orderBy("date")
    assert [r.sma_7day for r in trends.collect()] == [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 5.0]


def test_two_meters_one_household_month(spark):
    raw = hourly(spark, ["10"], meter="M1").unionByName(hourly(spark, ["20"], meter="M2"))
    s = silver_plan.silver_from_raw(raw, households(spark, []), keep_helpers=True)
    m = rollup.monthly_consumption(rollup.daily_rollup(s)).first()
    assert (m.total_kwh_monthly, m.avg_daily_kwh, m.days_recorded) == (30.0, 15.0, 2)


def test_repeated_dimension_key_keeps_reading_count(spark):
    raw = hourly(spark, ["1", "2", "3"])
    dims = households(spark, [("H1", "Zeta", "Villa", "10"), ("H1", "Alpha", "Studio", "n/a"), ("H1", "Alpha", "Studio", "n/a")])
    s = silver_plan.silver_from_raw(raw, dims).collect()
    assert len(s) == 3 and {r.city for r in s} == {"Alpha"} and {r.avg_daily_consumption for r in s} == {None}


def test_hour_start_follows_the_wall_clock(spark):
    raw = at_hours(spark, [(6, "1")], start=dt.datetime(2026, 3, 2, 0, 30, 0))
    s = silver_plan.silver_from_raw(raw, households(spark, []), keep_helpers=True)
    assert rollup.hourly_consumption(s).first().hour_start == dt.datetime(2026, 3, 2, 6, 0)


def test_hour_start_late_in_the_hour_and_with_fractions(spark):
    from wattline.functions.calendar import hour_start

    df = spark.sql("SELECT timestamp_ntz'2026-03-02 06:59:59.75' AS t")
    assert df.select(hour_start("t")).first()[0] == dt.datetime(2026, 3, 2, 6, 0)
