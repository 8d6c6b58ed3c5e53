"""Scans of delivered CSV files: gateway readings and the household export.

Readings stay lines of text here and are taken apart by ``landing``, which keeps
malformed ones, so Bronze stays a complete audit trail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOUSEHOLD_COLUMNS = ("household_id", "city", "house_type", "avg_daily_consumption")


def read_delivered_lines(spark: SparkSession, path: str, arrivals: DataFrame) -> DataFrame:
    """Delivered files as numbered lines, ready for ``landing.parse_landing_lines``.

    ``arrivals`` names files: path, file_name and arrived_at.  A file it lacks goes
    by its path and the time it was last changed.  Lines end with a line feed, with
    or without a carriage return.  A file is read whole, which its size, some hours
    of one gateway, allows.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("changed_at"),
        "value",
    )
    lines = files.join(arrivals.select("path", "file_name", "arrived_at"), "path", "left").select(
        F.coalesce("file_name", "path").alias("file_name"),
        F.coalesce(F.col("arrived_at").cast("timestamp_ntz"), "changed_at").alias("arrived_at"),
        F.posexplode(F.split("value", "\r?\n")).alias("_k", "line"),
    )
    return lines.select("file_name", (F.col("_k") + 1).alias("line_no"), "line", "arrived_at")


def read_households_csv(spark: SparkSession, path: str) -> DataFrame:
    """The household export as strings, bound by header name (typing happens in the dimension)."""
    verbatim = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df = spark.read.options(header="true", inferSchema="false", **verbatim).csv(path)
    return df.select(*[F.col(c).cast("string") for c in HOUSEHOLD_COLUMNS])
