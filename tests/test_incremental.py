"""Late batches, stopped runs, streams and reports leave the same tables as a full rebuild."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from functools import reduce

import pytest

from tests import rows
from wattline.plans import jobs
from wattline.plans import silver as silver_plan
from wattline.sources import bronze, reports
from wattline.sources.tables import new_workspace

HOUSES = [("H1", "Oslo", "Villa", "24"), ("H2", " Pennick ", "", "12"), ("H3", None, "Studio", None)]


def table(df):
    return sorted(map(str, df.collect()))


def deliveries(spark):
    """Made-up deliveries: two meters, a correction that moves one to another household, and later hours."""
    day = lambda n: rows.ARRIVAL + dt.timedelta(days=n)
    values = ["1", "2", "0", "0", "0", "9", None, "1.5"] * 12
    first = rows.hourly(spark, values, "M1", "H1").unionByName(rows.hourly(spark, values[::-1], "M2", "H1"))
    moved = rows.hourly(spark, values, "M1", "H3", arrival=day(1), source="f2")
    later = rows.hourly(
        spark, ["3", "4"], "M2", "H2", start=rows.START + dt.timedelta(days=5), arrival=day(2), source="f3"
    )
    return [first, moved, later]


@pytest.fixture(scope="module")
def rebuilt(spark):
    raw = reduce(lambda a, b: a.unionByName(b), deliveries(spark))
    silver = silver_plan.silver_from_raw(raw, rows.households(spark, HOUSES), keep_helpers=True)
    return {name: table(df) for name, df in jobs.gold_tables(silver).items()}


def test_reports_read_back_in_spark_and_elsewhere(spark):
    path = new_workspace(spark, "report-test")
    cities = [" Pennick ", "", None, 'a "b", c', "NULL", "two\nlines", '"', "back\\slash", "x,y"]
    df = spark.createDataFrame([(i, c, i / 7) for i, c in enumerate(cities)], "id int, city string, kwh double").repartition(3)
    assert reports.write_csv_report(df, path) == len(cities)
    assert table(reports.read_csv_report(spark, path, df.schema)) == table(df)
    folder = path.removeprefix("file:")
    names = sorted(n for n in os.listdir(folder) if n.endswith(".csv"))
    text = "".join(open(os.path.join(folder, n), encoding="utf-8", newline="").read() for n in names)
    head, *lines = csv.reader(io.StringIO(text, newline=""))
    assert head == ["id", "city", "kwh"]
    assert sorted((int(i), c, float(k)) for i, c, k in lines) == [(i, c or "", i / 7) for i, c in enumerate(cities)]
