"""Gold rollups: hourly, daily and monthly consumption, meter attributes and trends.

Sums are taken over exact micro-kWh and converted once, so totals do not
depend on row order or partitioning, and the hourly, daily and monthly
energy totals agree exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.config import DEFAULT, Thresholds
from wattline.functions.calendar import hour_start, month_key
from wattline.functions.exact import MICRO, micro_to_kwh, rest_of, round_micro, round_ratio, to_micro, wide

DAILY_COLUMNS = (
    "meter_id",
    "date",
    "household_id",
    "total_kwh_daily",
    "avg_hourly_kwh",
    "anomaly_count",
    "peak_hour",
)


def _mean_kwh(total_micro: str, count: str) -> F.Column:
    """Mean of values whose exact total is ``total_micro`` and whose rests add up to ``_r``."""
    return F.col(total_micro).cast("double") / F.col(count) / F.lit(float(MICRO)) + F.col("_r") / F.col(count)


HOURLY_COLUMNS = ("meter_id", "hour_start", "avg_kwh", "min_kwh", "max_kwh", "sum_kwh")


def hourly_consumption(silver: DataFrame) -> DataFrame:
    """One row per meter and wall-clock hour with readings: mean, min, max and total kWh."""
    return hourly_rollup(silver).select(*HOURLY_COLUMNS)


def utc_hourly_consumption(silver: DataFrame, ahead_minutes: int = 330) -> DataFrame:
    """Hourly rows by the clock hours of UTC, for wall-clock times ``ahead_minutes`` ahead of it.

    ``hour_start`` is still local, so it can lie within a local hour.
    """
    utc = hour_start(F.timestamp_add("MINUTE", F.lit(-ahead_minutes), F.col("timestamp")))
    hours = hourly_rollup(silver, F.timestamp_add("MINUTE", F.lit(ahead_minutes), utc))
    start_utc = F.timestamp_add("MINUTE", F.lit(-ahead_minutes), F.col("hour_start")).alias("hour_start_utc")
    return hours.select("meter_id", "hour_start", start_utc, *HOURLY_COLUMNS[2:])


def hourly_rollup(silver: DataFrame, start: F.Column | None = None) -> DataFrame:
    """Hourly rows with the exact helper ``_s``; ``start`` gives each reading's hour, else the wall-clock one."""
    start = hour_start("timestamp") if start is None else start
    g = silver.groupBy("meter_id", start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_micro").alias("_s"),
        F.sum("_rest").alias("_r"),
        F.min("units_consumed").alias("min_kwh"),
        F.max("units_consumed").alias("max_kwh"),
        latest_attributes().alias("_attr"),
    )
    return g.select(
        "meter_id",
        "hour_start",
        _mean_kwh("_s", "_n").alias("avg_kwh"),
        "min_kwh",
        "max_kwh",
        micro_to_kwh("_s", "_r").alias("sum_kwh"),
        "_s",
        "_r",
        "_attr",
    )


def latest_attributes() -> F.Column:
    """Aggregate: the household attributes of the group's latest reading, with its time."""
    return F.max(
        F.struct(
            F.col("_es").alias("es"),
            F.col("household_id").alias("household_id"),
            F.col("city").alias("city"),
            F.col("house_type").alias("house_type"),
        )
    )


def with_meter_attributes(rows: DataFrame, cols=("city", "house_type")) -> DataFrame:
    """Attach the meter's current attributes (of its latest reading) to rollup rows carrying ``_attr``.

    A window over ``meter_id`` on rows that are already partitioned by meter:
    no join, no second pass over Silver, no shuffle.
    """
    latest = F.max("_attr").over(Window.partitionBy("meter_id"))
    return rows.withColumn("_latest", latest).withColumns({c: F.col(f"_latest.{c}") for c in cols}).drop("_latest")


def anomaly_flag_count() -> F.Column:
    """Number of true flags on a reading (0..3); one reading can count twice."""
    return (
        F.col("is_spike").cast("int")
        + F.col("is_zero_extended").cast("int")
        + F.col("is_deviation").cast("int")
    )


def peak_key() -> F.Column:
    """Orders readings by value, then earlier time first; max() picks the day's peak."""
    return F.struct(
        F.col("units_consumed").alias("v"),
        (-F.col("_es")).alias("neg_es"),
        F.col("timestamp").alias("ts"),
        F.col("units_consumed").alias("kwh"),
    )


def daily_rollup(silver: DataFrame) -> DataFrame:
    """Daily rows per (meter_id, date, household_id) with exact helpers ``_s`` and ``_n``.

    The peak is taken per meter-day across households: the per-household
    maxima are combined by a window over (meter_id, date), which only sorts
    the already-aggregated rows.
    """
    g = silver.groupBy("meter_id", F.to_date("timestamp").alias("date"), "household_id").agg(
        F.sum("_micro").alias("_s"),
        F.sum("_rest").alias("_r"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(anomaly_flag_count()).cast("bigint").alias("anomaly_count"),
        F.max(peak_key()).alias("_peak"),
        latest_attributes().alias("_attr"),
    )
    day_peak = F.max("_peak").over(Window.partitionBy("meter_id", "date"))
    return g.withColumn("_day_peak", day_peak).select(
        "meter_id",
        "date",
        "household_id",
        micro_to_kwh("_s", "_r").alias("total_kwh_daily"),
        _mean_kwh("_s", "_n").alias("avg_hourly_kwh"),
        "anomaly_count",
        F.hour("_day_peak.ts").alias("peak_hour"),
        "_s",
        "_r",
        "_n",
        "_attr",
    )


def daily_consumption(silver: DataFrame) -> DataFrame:
    return daily_rollup(silver).select(*DAILY_COLUMNS)


def daily_peak_hour(clean: DataFrame) -> DataFrame:
    """Per meter and wall-clock date: the largest reading, its earliest time and the day's total."""
    g = clean.groupBy("meter_id", F.to_date("timestamp").alias("date")).agg(
        F.max(peak_key()).alias("_p"),
        F.sum("_micro").alias("_s"),
        F.sum("_rest").alias("_r"),
    )
    return g.select(
        "meter_id",
        "date",
        F.col("_p.ts").alias("peak_ts"),
        F.hour("_p.ts").alias("peak_hour"),
        F.col("_p.kwh").alias("peak_kwh"),
        micro_to_kwh("_s", "_r").alias("total_kwh"),
        "_s",
        "_r",
    )


def monthly_consumption(daily: DataFrame, params: Thresholds = DEFAULT) -> DataFrame:
    """Household x calendar month from daily rows (meter-days), with the anomaly rate.

    A plain aggregate: partial sums are combined map-side, so a bulk account
    with many meters does not concentrate its daily rows in one task.
    """
    g = daily.groupBy("household_id", month_key("date").alias("month")).agg(
        F.sum("_s").alias("_s"),
        F.sum("_r").alias("_r"),
        F.count(F.lit(1)).alias("days_recorded"),
        F.sum("anomaly_count").cast("bigint").alias("total_anomalies"),
    )
    return g.select(
        "household_id",
        "month",
        micro_to_kwh("_s", "_r").alias("total_kwh_monthly"),
        _mean_kwh("_s", "days_recorded").alias("avg_daily_kwh"),
        "total_anomalies",
        "days_recorded",
        round_ratio(
            F.col("total_anomalies"),
            wide("days_recorded") * F.lit(params.readings_per_day),
            4,
        ).alias("anomaly_rate"),
        "_s",
        "_r",
    )


def monthly_from_daily(daily: DataFrame, params: Thresholds = DEFAULT) -> DataFrame:
    """Monthly rows from stored daily rows, whose totals are exact to the micro-kWh again once parsed."""
    exact = daily.withColumn("_s", to_micro("total_kwh_daily"))
    return monthly_consumption(exact.withColumn("_r", rest_of("total_kwh_daily", "_s")), params).select(*MONTHLY_COLUMNS)


MONTHLY_COLUMNS = (
    "household_id",
    "month",
    "total_kwh_monthly",
    "avg_daily_kwh",
    "total_anomalies",
    "days_recorded",
    "anomaly_rate",
)


def meter_attributes(silver: DataFrame) -> DataFrame:
    """One row per meter: household, city and house type of its latest reading."""
    g = silver.groupBy("meter_id").agg(
        F.max_by(F.struct("household_id", "city", "house_type"), "_es").alias("_a")
    )
    return g.select("meter_id", "_a.household_id", "_a.city", "_a.house_type")


def trend_rows(daily: DataFrame, attributes: DataFrame | None = None, params: Thresholds = DEFAULT) -> DataFrame:
    """Daily rows with meter attributes and the unrounded trailing moving average helpers.

    Without ``attributes`` the meter's current attributes come from the
    daily rows themselves (their ``_attr``), in the same pass.
    """
    w = (
        Window.partitionBy("meter_id")
        .orderBy("date", "household_id")
        .rowsBetween(-(params.sma_rows - 1), Window.currentRow)
    )
    with_attrs = (
        with_meter_attributes(daily)
        if attributes is None
        else daily.join(attributes.select("meter_id", "city", "house_type"), "meter_id", "left")
    )
    return (
        with_attrs.withColumn("_sma_s", F.sum("_s").over(w))
        .withColumn("_sma_r", F.sum("_r").over(w))
        .withColumn("_sma_n", F.count(F.lit(1)).over(w))
    )


def consumption_trends(daily: DataFrame, attributes: DataFrame | None = None, params: Thresholds = DEFAULT) -> DataFrame:
    """Dashboard rows: daily use rounded to 3 decimals with a trailing 7-row moving average."""
    t = trend_rows(daily, attributes, params)
    return t.select(
        "meter_id",
        "city",
        "house_type",
        "date",
        round_micro(F.col("_s"), 1, 3, "_r").alias("total_kwh_daily"),
        round_micro(F.col("_s"), F.col("_n"), 3, "_r").alias("avg_hourly_kwh"),
        "peak_hour",
        round_micro(F.col("_sma_s"), F.col("_sma_n"), 3, "_sma_r").alias("sma_7day"),
        "anomaly_count",
    )
