"""Learned jobs evaluated on held-out data.  Every reading and label here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.rows import ARRIVAL, RAW_SCHEMA
from wattline.operators import analytics, clean, labels, models, rollup
from wattline.plans import silver as silver_plan

START = dt.datetime(2026, 3, 2)
LABEL_SCHEMA = "label_id bigint, meter_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, kind string, source string"


def series(meters: int, days: int, shape):
    rows = []
    for m in range(meters):
        for h in range(24 * days):
            ts = START + dt.timedelta(hours=h)
            rows.append((f"M{m:03d}", f"H{m:03d}", ts.strftime("%Y-%m-%d %H:%M:%S"), shape(m, ts), "f", ARRIVAL))
    return rows


def test_classifier_separates_faults_on_held_out_meters(spark):
    def value(m, ts):
        h = (ts - START).total_seconds() / 3600
        if 200 <= h < 208 and m % 2 == 0:
            return "0"
        if h in (300, 420):
            return f"{8.0 + m % 3:.3f}"
        return f"{1.0 + 0.4 * math.sin(ts.hour / 24 * 2 * math.pi):.3f}"

    raw = spark.createDataFrame(series(30, 21, value), RAW_SCHEMA)
    labels = []
    for m in range(30):
        mid = f"M{m:03d}"
        if m % 2 == 0:
            labels.append((len(labels), mid, START + dt.timedelta(hours=200), START + dt.timedelta(hours=207), "outage", "field"))
        labels.append((len(labels), mid, START + dt.timedelta(hours=300), START + dt.timedelta(hours=300), "spike", "desk"))
        labels.append((len(labels), mid, START + dt.timedelta(hours=100), START + dt.timedelta(hours=130), "normal", "desk"))
    lab = spark.createDataFrame(labels, LABEL_SCHEMA)
    s = silver_plan.silver_from_raw(raw, spark.createDataFrame([], "household_id string, city string, house_type string, avg_daily_consumption string"), keep_helpers=True)
    scored = models.anomaly_classifier(s, lab)
    held = scored.where(~F.col("in_training") & F.col("label").isNotNull())
    acc = held.select(F.avg(((F.col("fault_probability") > 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]
    assert held.count() > 0 and acc >= 0.9


def test_next_day_model_beats_moving_average_on_weekly_pattern(spark):
    def value(m, ts):
        weekend = ts.weekday() >= 5
        return f"{(2.0 if weekend else 1.0) + 0.01 * m:.3f}"

    raw = spark.createDataFrame(series(6, 70, value), RAW_SCHEMA)
    day_totals = rollup.daily_peak_hour(clean.clean_readings(raw))
    out = models.next_day_load_model(day_totals).where("held_out")
    err = out.select(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("sma_forecast") - F.col("actual"))).alias("sma"),
    ).first()
    assert err.model < err.sma


def test_profile_clusters_split_morning_and_evening_meters(spark):
    def value(m, ts):
        peak = 8 if m < 5 else 20
        return "3.000" if ts.hour == peak else "0.500"

    raw = spark.createDataFrame(series(10, 14, value), RAW_SCHEMA)
    s = silver_plan.silver_from_raw(raw, spark.createDataFrame([], "household_id string, city string, house_type string, avg_daily_consumption string"), keep_helpers=True)
    clusters = models.meter_profile_clusters(rollup.hourly_rollup(s), k=2).collect()
    morning = {r.cluster for r in clusters if r.meter_id < "M005"}
    evening = {r.cluster for r in clusters if r.meter_id >= "M005"}
    assert len(morning) == 1 and len(evening) == 1 and morning != evening
    assert {r.weekday_peak_hour for r in clusters if r.meter_id < "M005"} == {8}


def test_approx_distinct_within_five_percent(spark, sf01):
    from wattline import runs

    est = runs.approx_distinct_meters_daily(spark, sf01)
    exact = runs.silver_readings(spark, sf01).groupBy("city", F.to_date("timestamp").alias("date")).agg(
        F.countDistinct("meter_id").alias("exact")
    )
    joined = est.join(exact, ["city", "date"], "full")
    assert joined.where(F.col("exact").isNull() | F.col("meters_estimate").isNull()).count() == 0
    assert joined.where(F.abs(F.col("meters_estimate") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_approx_quantiles_within_rank_tolerance(spark, sf01):
    from wattline import runs

    q = runs.approx_load_quantiles(spark, sf01).collect()
    s = silver_plan.silver_from_raw(
        spark.read.parquet(f"{sf01}/meter_readings.parquet"), spark.read.parquet(f"{sf01}/household_info.parquet"), keep_helpers=True
    )
    hourly = analytics.with_city(rollup.hourly_rollup(s), rollup.meter_attributes(s)).withColumn(
        "month", F.date_format("hour_start", "yyyy-MM")
    )
    groups = {}
    for r in hourly.select("city", "month", "sum_kwh").collect():
        groups.setdefault((r.city, r.month), []).append(r.sum_kwh)
    for row in q:
        values = sorted(groups[(row.city, row.month)])
        n = len(values)
        assert row.hours == n
        for p, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(p * n)
            slack = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_next_day_after_the_last_is_forecast(spark):
    raw = spark.createDataFrame(series(3, 40, lambda m, ts: f"{1 + m + ts.hour / 24:.3f}"), RAW_SCHEMA)
    out = models.next_day_load_model(rollup.daily_peak_hour(clean.clean_readings(raw)))
    ahead = out.where("actual is null").collect()
    assert {r.meter_id: r.date for r in ahead} == {f"M{m:03d}": (START + dt.timedelta(days=40)).date() for m in range(3)}
    assert all(r.held_out and r.predicted > 0 for r in ahead)


def test_classifier_without_labels_gives_no_probability(spark):
    raw = spark.createDataFrame(series(2, 3, lambda m, ts: "1"), RAW_SCHEMA)
    s = silver_plan.silver_from_raw(raw, spark.createDataFrame([], "household_id string, city string, house_type string, avg_daily_consumption string"), keep_helpers=True)
    scored = models.anomaly_classifier(s, spark.createDataFrame([], LABEL_SCHEMA))
    assert scored.count() == 144 and scored.where("fault_probability is not null").count() == 0


def test_high_band_lies_above_medium(spark):
    """Spike alerts of rising deviation: false ones up to 100 %, confirmed ones from 60 % on (made up)."""
    alerts, known = [], []
    for k, (pct, fault) in enumerate([(40, 0), (60, 1), (80, 0), (100, 0), (120, 1), (200, 1), (300, 1)]):
        at = START + dt.timedelta(hours=k)
        alerts.append((f"M{k}", at, "SPIKE", float(pct)))
        known.append((k, f"M{k}", at, at, "spike" if fault else "normal", "desk"))
    rows = labels.severity_band_calibration(
        spark.createDataFrame(alerts, "meter_id string, timestamp timestamp_ntz, anomaly_type string, deviation_pct double"),
        spark.createDataFrame(known, LABEL_SCHEMA),
        thresholds=(25, 50, 110, 150, 250),
    ).collect()
    assert [r.threshold for r in rows if r.is_medium_band] == [25]
    assert [r.threshold for r in rows if r.is_high_band] == [110]
    top = labels.severity_band_calibration(
        spark.createDataFrame(alerts[4:], "meter_id string, timestamp timestamp_ntz, anomaly_type string, deviation_pct double"),
        spark.createDataFrame(known[4:], LABEL_SCHEMA),
        thresholds=(25, 50),
    ).collect()
    assert [(r.threshold, r.is_medium_band, r.is_high_band) for r in sorted(top)] == [(25, True, False), (50, False, True)]


@pytest.mark.parametrize("job", ["anomaly_classifier", "next_day_load_model", "meter_profile_clusters"])
def test_features_are_stored_for_training_and_scoring(spark, sf001, job):
    from wattline import runs

    read = getattr(runs, job)(spark, sf001).inputFiles()
    assert read and not any("meter_readings" in f for f in read)


def test_fault_label_wins_over_a_normal_period(spark):
    at = lambda h: START + dt.timedelta(hours=h)
    readings = spark.createDataFrame([(m, at(h)) for m in ("A", "B") for h in range(4)], "meter_id string, timestamp timestamp_ntz")
    known = [(1, "A", at(0), at(2), "normal", "desk"), (2, "A", at(1), None, "spike", "desk"), (3, "A", at(1), at(1), "normal", "desk")]
    rows = models.with_labels(readings, spark.createDataFrame(known, LABEL_SCHEMA)).collect()
    assert {(r.meter_id, r.timestamp): r.label for r in rows if r.label is not None} == {("A", at(0)): 0.0, ("A", at(1)): 1.0, ("A", at(2)): 0.0}
