"""Compare the stored layers with each other, so that lost, doubled or altered energy shows before reports go out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.calendar import month_key
from wattline.functions.exact import energy, kwh, rest_of, to_micro
from wattline.operators import clean
from wattline.operators.alerts import ALERT_TYPES
from wattline.plans import jobs
from wattline.sources import bronze

#: Totals of two layers count as equal up to this difference.
SAME_KWH = 0.001

COUNTS = ("bronze_readings", "silver_rows", "silver_flags", "alerts")
ENERGY = ("silver_kwh", "hourly_kwh", "daily_kwh", "monthly_kwh")


def reconcile_layers(spark: SparkSession, layout: jobs.Layout) -> DataFrame:
    """One row per month found in any stored table, with the totals of each layer and whether they agree.

    Every table is read once and summed by month before anything is compared.
    """

    def gold(name: str) -> DataFrame:
        return jobs.read_gold(spark, layout, name)

    def by_month(rows: DataFrame, month: Column, used: str | None = None, total: str = "", **counts: Column) -> DataFrame:
        sums = [c.alias(name) for name, c in counts.items()]
        if used:
            rows = rows.withColumn("_micro", to_micro(used))
            rows = rows.withColumn("_rest", rest_of(used, "_micro"))
            sums += energy(total)
        return rows.groupBy(month.alias("month")).agg(*sums)

    delivered = clean.parse_readings(clean.raw_from_bronze(bronze.read_bronze(spark, layout.bronze, layout.fmt)))
    every = F.count("*")
    flags = reduce(lambda a, b: a + b, (F.count_if(name) for name, _ in ALERT_TYPES))
    at = month_key("timestamp")
    parts = [
        by_month(delivered.select("meter_id", "timestamp").distinct(), at, bronze_readings=every),
        by_month(jobs.read_silver(spark, layout.silver, layout.fmt), at, "units_consumed", "silver_kwh",
                 silver_rows=every, silver_flags=flags),
        by_month(gold("hourly_consumption"), month_key("hour_start"), "sum_kwh", "hourly_kwh"),
        by_month(gold("daily_consumption"), month_key("date"), "total_kwh_daily", "daily_kwh"),
        by_month(gold("monthly_consumption"), F.col("month"), "total_kwh_monthly", "monthly_kwh"),
        by_month(gold("anomaly_alerts"), at, alerts=every),
    ]
    names = [*COUNTS, *ENERGY, *(f"{name}_rest" for name in ENERGY)]
    layers = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    months = layers.groupBy("month").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names))
    months = months.select("month", *COUNTS, *(kwh(name).alias(name) for name in ENERGY))
    same = (F.col("bronze_readings") == F.col("silver_rows")) & (F.col("silver_flags") == F.col("alerts"))
    for name in ENERGY[1:]:
        same &= F.abs(F.col(name) - F.col("silver_kwh")) <= SAME_KWH
    return months.select("month", "bronze_readings", "silver_rows", *ENERGY, "silver_flags", "alerts", same.alias("balanced"))
