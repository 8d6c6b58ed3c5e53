"""Hot keys: a reading delivered many times and a bulk account holding most readings (made-up rows)."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tests.rows import RAW_SCHEMA, START, households
from wattline.operators import clean
from wattline.plans import silver as silver_plan


def test_many_copies_of_one_reading_collapse_before_the_shuffle(spark):
    arrival = dt.datetime(2026, 6, 1)
    copies = spark.range(40000).select(
        F.lit("M1").alias("meter_id"),
        F.lit("H1").alias("household_id"),
        F.lit("2026-03-02 00:00:00").alias("timestamp"),
        F.lit("0.5").alias("units_consumed"),
        F.lit("f1").alias("source_file"),
        F.lit(arrival).cast("timestamp_ntz").alias("ingested_at"),
    )
    late = spark.createDataFrame(
        [("M1", "H1", "2026-03-02 00:00:00", "0.7", "f2", dt.datetime(2026, 6, 2))], RAW_SCHEMA
    )
    deduped = clean.dedup_latest(clean.parse_readings(copies.unionByName(late).repartition(8)))
    rows = deduped.collect()
    assert len(rows) == 1 and rows[0].units_consumed_raw == 0.7
    plan = deduped._jdf.queryExecution().executedPlan().toString()
    # A partial (map-side) aggregate sits below the first exchange.
    first_exchange = plan.rfind("Exchange hashpartitioning")
    assert "HashAggregate" in plan[first_exchange:]


def test_bulk_household_is_not_shuffled_by_household(spark):
    rows = []
    for m in range(40):
        hh = "H0" if m < 30 else f"H{m}"
        for h in range(48):
            ts = (START + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S")
            rows.append((f"M{m:02d}", hh, ts, f"{1 + (h % 5) * 0.1:.3f}", "f", dt.datetime(2026, 6, 1)))
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    dims = households(spark, [("H0", "Bulk City", "Apartment", "500")] + [(f"H{m}", "Town", "Villa", "12") for m in range(30, 40)])
    s = silver_plan.silver_from_raw(raw, dims)
    assert s.count() == 40 * 48
    assert s.where(F.col("household_id") == "H0").select("city").distinct().collect()[0].city == "Bulk City"
    plan = s._jdf.queryExecution().executedPlan().toString()
    by_household = re.findall(r"Exchange hashpartitioning\(household_id#\d+[^)]*\)", plan)
    # Only the household export and the small (meter, household) pairs may be keyed by household.
    assert all("meter_id" in e or e.count("#") == 1 for e in by_household)
    assert len(re.findall(r"Exchange hashpartitioning\(meter_id#\d+, \d+\)", plan)) <= 2
