"""Series across meter exchanges, and the change feed of a late delivery."""

from __future__ import annotations

import datetime as dt
import random
from functools import reduce

from tests import rows
from wattline import runs
from wattline.operators import series
from wattline.plans import silver as silver_plan
from wattline.sources.bronze import bronze_from_readings
from wattline.sources.tables import new_workspace

REGISTER = "old_meter_id string, new_meter_id string, exchanged_at timestamp_ntz"


def at(hour):
    return rows.START + dt.timedelta(hours=hour)


def test_a_chain_of_three_meters_is_one_meter(spark):
    """Readings of one meter, dealt to three that replace each other, with test readings outside their service."""
    values = ["1", "2", "0", None, "9", "0", "0", "0"] * 30
    whole = rows.hourly(spark, values, "A", "H1")
    parts = [("M3", 0, 50), ("M1", 50, 130), ("M2", 130, 240)]
    dealt = [rows.hourly(spark, values[a:b], m, "H1", start=at(a)) for m, a, b in parts]
    outside = [rows.hourly(spark, ["77"] * 3, "M1", "H1", start=at(40)), rows.hourly(spark, ["0"] * 9, "M3", "H1", start=at(50))]
    other = rows.hourly(spark, ["5", "6"], "Z", "H2")
    register = [("M3", "M1", at(50)), ("M1", "M2", at(130)), ("M2", None, at(240)), ("Q1", "Q2", at(3))]
    raw = reduce(lambda a, b: a.unionByName(b), [*dealt, *outside, other])
    found = series.silver_series(raw, spark.createDataFrame(register, REGISTER))
    expected = silver_plan.flagged_readings(whole)
    columns = [c for c in series.SERIES_COLUMNS if c not in ("series_id", "meter_id")]
    assert sorted(map(str, found.where("meter_id = 'M1'").select(columns).collect())) == sorted(
        map(str, expected.select(columns).collect())
    )
    members = {r.timestamp: r.meter_id for r in series.public_series(found).where("series_id = 'M1'").collect()}
    assert [members[at(h)] for h in (0, 49, 50, 129, 130, 239)] == ["M3", "M3", "M1", "M1", "M2", "M2"]
    assert found.where("meter_id = 'Z'").count() == 2
    daily = series.series_rollups(found)["daily"]
    assert daily.where("series_id = 'M1'").count() == 10


def test_without_exchanges_series_are_meters(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/meter_readings.parquet")
    out = series.public_series(series.silver_series(raw, spark.createDataFrame([], REGISTER)))
    columns = [c for c in series.SERIES_COLUMNS if c != "series_id"]
    silver = runs.silver_readings(spark, sf001).select(columns)
    assert out.where("series_id != meter_id").count() == 0
    assert out.select(columns).exceptAll(silver).count() == 0 and silver.exceptAll(out.select(columns)).count() == 0


def test_joined_up_equals_a_plain_search(spark):
    rnd = random.Random(4)
    links = [(f"m{rnd.randrange(300)}", f"m{rnd.randrange(300)}") for _ in range(170)] + [(f"c{i:03}", f"c{i + 1:03}") for i in range(40)]
    links += [("x", "y"), ("y", "x"), ("s", "s")]
    label = {n: n for link in links for n in link}
    for _ in range(len(label)):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = series.joined_up(spark.createDataFrame(links, "a string, b string")).collect()
    assert {r.node: r.first for r in found} == label and len(found) == len(label)
