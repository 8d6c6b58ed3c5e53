"""Series of readings that go on when a meter is replaced.

Meters joined by exchanges form one series, named by the smallest meter_id.  A
meter's readings count while it is in service.  Every rule of Silver then runs
over the series as if it were one meter, so fills, averages, runs and baselines
cross an exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.config import DEFAULT, Thresholds
from wattline.operators import clean, detect, rollup

SERIES_COLUMNS = (
    "series_id",
    "timestamp",
    "meter_id",
    "household_id",
    "units_consumed",
    "is_valid",
    "is_imputed",
    "rolling_avg_7d",
    "is_spike",
    "is_zero_extended",
    "is_deviation",
)


def joined_up(links: DataFrame) -> DataFrame:
    """``node`` and ``first``, the smallest node it is connected with, from links (a, b); every linked node once.

    In each round a node hangs its larger neighbours on the smallest node it
    knows, then its smaller ones; rounds are about the logarithm of the longest
    chain.  Each is checkpointed.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = smaller.unionByName(lowest.withColumnRenamed("m", "b")).distinct().checkpoint()
        chained = pairs.join(pairs.select(F.col("b").alias("a")), "a", "left_semi")
        if chained.isEmpty() and pairs.groupBy("a").count().where("count > 1").isEmpty():
            break
    hung = pairs.select(F.col("a").alias("node"), F.col("b").alias("first"))
    return nodes.join(hung, "node", "left").select("node", F.coalesce("first", "node").alias("first"))


def meters_in_series(exchanges: DataFrame) -> DataFrame:
    """meter_id, series_id and the time in service (``since``, ``until``) of every meter in the register."""
    removed = exchanges.select(F.col("old_meter_id").alias("meter_id"), F.col("exchanged_at").alias("until"))
    installed = exchanges.select(F.col("new_meter_id").alias("meter_id"), F.col("exchanged_at").alias("since"))
    service = removed.unionByName(installed, allowMissingColumns=True).where("meter_id is not null").groupBy("meter_id")
    service = service.agg(F.max("since").cast("timestamp_ntz").alias("since"), F.min("until").cast("timestamp_ntz").alias("until"))
    links = exchanges.where("new_meter_id is not null and old_meter_id is not null")
    series = joined_up(links.select(F.col("old_meter_id").alias("a"), F.col("new_meter_id").alias("b")))
    joined = service.join(series.withColumnRenamed("node", "meter_id"), "meter_id", "left")
    return joined.select("meter_id", F.coalesce("first", "meter_id").alias("series_id"), "since", "until")


def silver_series(raw: DataFrame, exchanges: DataFrame, params: Thresholds = DEFAULT) -> DataFrame:
    """Raw readings -> cleaned and flagged readings per series; helper columns stay for rollups.

    ``meter_id`` holds the series and ``member`` the reading's own meter, until
    ``public_series`` names them.  Of several readings of a series at one time,
    that of the smallest meter stays.
    """
    parsed = clean.parse_readings(raw).drop("source_file")  # long, and no rule needs it
    copies = parsed.dropDuplicates()
    placed = copies.join(meters_in_series(exchanges), "meter_id", "left").where(
        "(since is null or timestamp >= since) and (until is null or timestamp < until)"
    )
    series = placed.withColumnRenamed("meter_id", "member").withColumn("meter_id", F.coalesce("series_id", "member"))
    kept = clean.latest_of_copies(series.drop("series_id", "since", "until").repartition("meter_id"), "member")
    filled = clean.forward_fill(clean.validity_flags(clean.meter_order(kept)), params)
    return detect.detect_anomalies(filled, params)


def public_series(series: DataFrame) -> DataFrame:
    return series.withColumnsRenamed({"meter_id": "series_id", "member": "meter_id"}).select(*SERIES_COLUMNS)


def series_rollups(series: DataFrame) -> dict[str, DataFrame]:
    """Hourly and daily consumption per series."""
    rows = series.withColumns({c: F.lit(None).cast("string") for c in ("city", "house_type")})
    tables = {"hourly": rollup.hourly_consumption(rows), "daily": rollup.daily_consumption(rows)}
    return {name: t.withColumnRenamed("meter_id", "series_id") for name, t in tables.items()}
