"""Physical-plan checks: no Python in the hot path, pruned scans, pushed filters, bounded shuffles."""

from __future__ import annotations

import re

from wattline import runs
from wattline.operators import clean, history

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_runs_without_python_and_shuffles_readings_by_meter(spark, sf001):
    p = plan(runs.silver_readings(spark, sf001))
    assert not any(n in p for n in PYTHON_NODES)
    assert "SinglePartition" not in p
    meter_only = re.findall(r"Exchange hashpartitioning\(meter_id#\d+, \d+\)", p)
    household = re.findall(r"Exchange hashpartitioning\(household_id#\d+", p)
    # One meter shuffle of the readings and one of the small per-meter household map.
    assert len(meter_only) <= 2
    # Only the household export itself is shuffled by household, never the readings.
    assert len(household) <= 1


def test_file_names_are_not_shuffled_with_the_readings(spark, sf001):
    assert "source_file" not in plan(runs.silver_readings(spark, sf001))


def test_cleaning_shuffles_the_readings_once(spark, sf001):
    assert plan(clean.clean_readings(runs._raw(spark, sf001))).count("Exchange ") == 1


def test_first_closed_totals_do_not_sort_to_aggregate(spark, sf001):
    versions = history.reading_versions(runs.parse_readings(spark, sf001))
    assert "SortAggregate" not in plan(versions)


def test_scans_are_pruned_and_filters_pushed(spark, sf001):
    p = plan(runs.parse_readings(spark, sf001))
    assert "PushedFilters: [IsNotNull(meter_id), IsNotNull(household_id)]" in runs.parse_readings(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    dims = plan(runs.household_dimension(spark, sf001))
    assert "meter_id" not in dims
    audit = runs.meter_gap_report(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    read_schema = re.findall(r"ReadSchema: (struct<[^>]*>)", audit)
    assert read_schema and all("units_consumed:" in s or "household_id" in s for s in read_schema)
    assert p


def test_aggregations_are_hash_based_where_possible(spark, sf001):
    for q in (runs.city_daily_load, runs.household_hourly_load, runs.monthly_consumption):
        p = plan(q(spark, sf001))
        assert "HashAggregate" in p
        assert not any(n in p for n in PYTHON_NODES)
