"""As-of views: closed-day totals checked against a brute-force recompute at each close time."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from wattline import runs
from wattline.operators import clean, history
from wattline.sources import tables


def test_first_closed_totals_match_recompute_at_close(spark, odd_dir):
    raw = tables.read_table(spark, odd_dir, tables.READINGS)
    first = history.first_closed_totals(clean.parse_readings(raw), 6).cache()
    days = [r[0] for r in first.select("date").distinct().orderBy("date").collect()]
    for day in days[::9]:
        close = datetime.datetime.combine(day, datetime.time()) + datetime.timedelta(hours=30)
        brute = (
            history.daily_totals(history.readings_as_of(raw, close.strftime("%Y-%m-%d %H:%M:%S")))
            .where(F.col("date") == F.lit(day))
            .select("meter_id", "readings", "_s")
        )
        mine = first.where(F.col("date") == F.lit(day)).select("meter_id", "readings", "_s")
        assert brute.exceptAll(mine).count() == 0, day
        assert mine.exceptAll(brute).count() == 0, day
    first.unpersist()


def test_as_of_after_last_arrival_equals_final_daily_totals(spark, sf001):
    raw = tables.read_table(spark, sf001, tables.READINGS)
    late = history.daily_totals_as_of(raw, "2100-01-01 00:00:00").select("meter_id", "date", "total_kwh")
    final = runs.daily_peak_hour(spark, sf001).select("meter_id", "date", F.col("total_kwh"))
    assert late.exceptAll(final).count() == 0
    assert final.exceptAll(late).count() == 0


def test_restatements_only_list_changed_days(spark, odd_dir):
    r = runs.daily_restatements(spark, odd_dir)
    bad = r.where(
        F.col("first_total").isNotNull() & (F.abs(F.col("final_total") - F.col("first_total")) <= 0.0005)
    )
    assert bad.count() == 0
    assert r.where(F.col("first_total").isNull() & (F.col("delta_kwh") != F.col("final_total"))).count() == 0
