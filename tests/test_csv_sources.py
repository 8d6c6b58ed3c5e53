"""Delivered CSV files keep ragged rows and lineage."""

from __future__ import annotations

import os
import tempfile
from wattline.sources.bronze import bronze_from_landing
from wattline.sources.csv_files import read_delivered_lines, read_households_csv


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


#: Made-up delivery: a good row, a 2-field row, a 5-field row and a legacy numeric-looking meter id.
LINES = [
    "meter_id,household_id,timestamp,units_consumed",
    "SM1,HH1,2026-03-02 00:00:00,0.5",
    "SM1,HH1",
    "SM1,HH1,2026-03-02 01:00:00,0.7,extra",
    "007,HH2,2026-03-02 02:00:00,0.1",
    "",
]


def test_household_csv_binds_by_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    write(folder, "hh.csv", "city,household_id,avg_daily_consumption,house_type\nZeta,HH1,12,Villa\n")
    row = read_households_csv(spark, folder).first()
    assert (row.household_id, row.city, row.house_type, row.avg_daily_consumption) == ("HH1", "Zeta", "Villa", "12")
