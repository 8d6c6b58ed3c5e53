"""Household statements that keep measured energy apart from estimated energy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.calendar import month_key
from wattline.functions.exact import energy, kwh, rest_of, to_micro


def monthly_statement(hourly_complete: DataFrame) -> DataFrame:
    """One row per household and month from readings whose absent hours were filled.

    Every reading counts for the household it names, so a meter that moved bills
    both households for their own part.  ``estimated_share`` is NULL without energy.
    """
    readings = hourly_complete.withColumn("_micro", to_micro("units_consumed"))
    readings = readings.withColumn("_rest", rest_of("units_consumed", "_micro"))
    # By meter first: one row per meter then counts meters, also in accounts that hold most readings.
    by_meter = readings.groupBy("household_id", month_key("timestamp").alias("month"), "meter_id").agg(
        *energy("measured", where=~F.col("is_imputed")),
        *energy("estimated", where=F.col("is_imputed")),
        F.count_if("is_imputed").alias("estimated_readings"),
    )
    sums = ("measured", "measured_rest", "estimated", "estimated_rest", "estimated_readings")
    statement = by_meter.groupBy("household_id", "month").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums), F.count("*").alias("meters")
    )
    total = F.col("measured_kwh") + F.col("estimated_kwh")
    return (
        statement.withColumn("measured_kwh", kwh("measured"))
        .withColumn("estimated_kwh", kwh("estimated"))
        .withColumn("total_kwh", total)
        .withColumn("estimated_share", F.when(F.col("total_kwh") != 0, F.col("estimated_kwh") / F.col("total_kwh")))
        .select(
            "household_id", "month", "measured_kwh", "estimated_kwh", "total_kwh", "estimated_share", "meters",
            "estimated_readings",
        )
    )
