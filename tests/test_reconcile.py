"""A row that is doubled in one stored table unbalances its month, and no other."""

from __future__ import annotations

import datetime as dt

from tests import rows
from wattline.plans import jobs, reconcile
from wattline.sources.tables import new_workspace


def test_a_doubled_row_shows(spark):
    layout = jobs.Layout(new_workspace(spark, "reconcile-test"))
    april = rows.hourly(spark, ["2", "bad", "0"], start=dt.datetime(2026, 4, 1))
    raw = rows.hourly(spark, ["1", "2", "30"]).unionByName(april)
    jobs.raw_to_reports(spark, raw, rows.households(spark, [("H1", "Pennick", "Villa", "24")]), layout)

    def balanced():
        return {r.month: r.balanced for r in reconcile.reconcile_layers(spark, layout).collect()}

    assert balanced() == {"2026-03": True, "2026-04": True}
    daily = jobs.read_gold(spark, layout, "daily_consumption").where("date = '2026-04-01'").collect()
    schema = jobs.read_gold(spark, layout, "daily_consumption").schema
    spark.createDataFrame(daily, schema).write.mode("append").parquet(layout.gold("daily_consumption"))
    assert balanced() == {"2026-03": True, "2026-04": False}
