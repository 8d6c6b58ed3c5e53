"""Laws the jobs must keep: counts that agree, round trips, idempotent appends and upserts."""

from __future__ import annotations

import posixpath

from pyspark.sql import functions as F

from wattline import runs
from wattline.plans import jobs
from wattline.plans import silver as silver_plan
from wattline.sources import tables
from wattline.sources import bronze as bronze_io
from wattline.sources.reports import read_csv_report


def same_multiset(a, b):
    assert a.columns == b.columns, (a.columns, b.columns)
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def layout(spark, label):
    return jobs.Layout(tables.new_workspace(spark, label))


def test_rejected_plus_parsed_equals_input(spark, odd_dir):
    raw = tables.read_table(spark, odd_dir, tables.READINGS)
    assert runs.rejected_rows(spark, odd_dir).count() + runs.parse_readings(spark, odd_dir).count() == raw.count()


def test_bronze_append_doubles_and_overwrite_keeps_one_copy(spark, sf001):
    lay = layout(spark, "test-bronze")
    rows = bronze_io.bronze_from_readings(tables.read_table(spark, sf001, tables.READINGS))
    n = rows.count()
    assert bronze_io.write_bronze(rows, lay.bronze) == n
    bronze_io.write_bronze(rows, lay.bronze)
    assert bronze_io.read_bronze(spark, lay.bronze).count() == 2 * n
    bronze_io.write_bronze(rows, lay.bronze, mode="overwrite")
    same_multiset(bronze_io.read_bronze(spark, lay.bronze), rows)


def test_silver_roundtrip_keeps_schema_and_rows(spark, odd_dir):
    got = runs.silver_roundtrip(spark, odd_dir)
    assert got.schema == silver_plan.SILVER_SCHEMA
    same_multiset(got, runs.silver_readings(spark, odd_dir))
    legacy = got.where(F.col("meter_id").startswith("0")).limit(1).collect()
    assert all(r.meter_id.startswith("0") for r in legacy)


def test_silver_does_not_depend_on_input_order_or_partitioning(spark, sf001):
    raw = tables.read_table(spark, sf001, tables.READINGS)
    hh = tables.read_table(spark, sf001, tables.HOUSEHOLDS)
    a = silver_plan.silver_from_raw(raw, hh)
    b = silver_plan.silver_from_raw(raw.repartition(7).orderBy(F.rand(3)), hh.repartition(3))
    same_multiset(a, b)


def test_gold_laws(spark, sf01):
    lay = layout(spark, "test-gold")
    bronze = bronze_io.bronze_from_readings(tables.read_table(spark, sf01, tables.READINGS))
    summary = jobs.run_silver(spark, bronze, tables.read_table(spark, sf01, tables.HOUSEHOLDS), lay)
    counts = jobs.run_gold(spark, lay)
    assert counts["consumption_trends"] == counts["daily_consumption"]
    daily = jobs.read_gold(spark, lay, "daily_consumption")
    assert counts["anomaly_alerts"] == daily.agg(F.sum("anomaly_count")).first()[0]
    hourly = jobs.read_gold(spark, lay, "hourly_consumption").agg(F.sum("sum_kwh")).first()[0]
    day = daily.agg(F.sum("total_kwh_daily")).first()[0]
    month = jobs.read_gold(spark, lay, "monthly_consumption").agg(F.sum("total_kwh_monthly")).first()[0]
    assert abs(hourly - day) < 1e-6 and abs(day - month) < 1e-6
    q = runs.quality_summary(spark, sf01).first().asDict()
    assert q == summary
    # Alerts built from stored Silver equal the in-plan alerts.
    same_multiset(jobs.read_gold(spark, lay, "anomaly_alerts"), runs.anomaly_alerts(spark, sf01))


def test_csv_reports_read_back_as_the_tables(spark, sf001):
    lay = layout(spark, "test-reports")
    bronze = bronze_io.bronze_from_readings(tables.read_table(spark, sf001, tables.READINGS))
    jobs.run_silver(spark, bronze, tables.read_table(spark, sf001, tables.HOUSEHOLDS), lay)
    jobs.run_gold(spark, lay)
    counts = jobs.run_reports(spark, lay)
    for name in jobs.GOLD_TABLES:
        table = jobs.read_gold(spark, lay, name)
        back = read_csv_report(spark, lay.report(name), table.schema)
        assert counts[name] == table.count()
        same_multiset(back, table)
        header_lines = spark.read.text(lay.report(name)).where(F.col("value").startswith("meter_id,") | F.col("value").startswith("household_id,"))
        assert header_lines.count() == 1


def test_raw_to_reports_counts(spark, sf001):
    rows = {(r.stage, r.table_name): r.rows for r in runs.raw_to_reports(spark, sf001).collect()}
    assert rows[("bronze", "bronze")] == tables.read_table(spark, sf001, tables.READINGS).count()
    assert rows[("silver", "silver")] == runs.silver_readings(spark, sf001).count()
    for name in jobs.GOLD_TABLES:
        assert rows[("gold", name)] == rows[("report", name)]


def test_alerts_are_sorted(spark, sf001):
    rows = runs.anomaly_alerts(spark, sf001).collect()
    keys = [(r.timestamp, r.meter_id, r.anomaly_type) for r in rows]
    assert keys == sorted(keys)


def test_workspaces_are_fresh(spark):
    a = tables.new_workspace(spark, "x")
    b = tables.new_workspace(spark, "x")
    assert a != b and posixpath.dirname(a) == posixpath.dirname(b)


def test_silver_partitioned_by_meter_reads_back_unchanged(spark, odd_dir):
    lay = layout(spark, "test-silver-by-meter")
    raw = tables.read_table(spark, odd_dir, tables.READINGS)
    hh = tables.read_table(spark, odd_dir, tables.HOUSEHOLDS)
    silver = silver_plan.silver_from_raw(raw, hh, keep_helpers=True)
    jobs.write_silver(silver, lay.silver, partition_by="meter_id")
    back = jobs.read_silver(spark, lay.silver)
    assert back.schema == silver_plan.SILVER_SCHEMA
    same_multiset(back, silver_plan.public(silver))
    # A made-up legacy meter with a numeric-looking id keeps its leading zeros.
    from tests.rows import households, hourly

    legacy = silver_plan.silver_from_raw(hourly(spark, ["1", "2"], meter="007"), households(spark, []), keep_helpers=True)
    path = lay.path("legacy")
    jobs.write_silver(legacy, path, partition_by="meter_id")
    assert {r.meter_id for r in jobs.read_silver(spark, path).collect()} == {"007"}
