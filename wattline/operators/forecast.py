"""Forecasts: smoothed daily use, a score for the moving average, and the load of cities for a week ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.calendar import hour_start
from wattline.functions.exact import MICRO, energy, kwh, micro_to_kwh

def exponential_smoothing_forecast(day_totals: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Smooth each meter's daily totals: s_1 = x_1, s_t = alpha x_t + (1 - alpha) s_(t-1).

    A meter's days, which grow with the calendar and not with the fleet, are
    gathered in order and folded by one aggregate that keeps every value on the
    way.  Missing days are skipped.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be in (0, 1]")
    days = day_totals.groupBy("meter_id").agg(F.array_sort(F.collect_list(F.struct("date", "total_kwh"))).alias("days"))

    def step(done: F.Column, day: F.Column) -> F.Column:
        total, before = day["total_kwh"], F.try_element_at(done, F.lit(-1))
        return F.concat(done, F.array(F.coalesce(alpha * total + (1 - alpha) * before, total)))

    smoothed = F.aggregate("days", F.array().cast("array<double>"), step)
    rows = days.select("meter_id", F.explode(F.arrays_zip("days", smoothed.alias("smoothed"))).alias("r"))
    return rows.select(
        "meter_id", "r.days.date", "r.days.total_kwh", "r.smoothed", F.col("r.smoothed").alias("forecast_next_day")
    )


def forecast_error_mape(trends: DataFrame) -> DataFrame:
    """Score the previous row's unrounded 7-row average as each day's forecast, per meter.

    ``trends`` are trend rows with the exact helpers ``_s`` (day total) and
    ``_sma_s``/``_sma_n`` (moving-average sum and count), and their rests.
    """
    w = Window.partitionBy("meter_id").orderBy("date", "household_id")
    sma = F.col("_sma_s").cast("double") / F.col("_sma_n") / F.lit(float(MICRO)) + F.col("_sma_r") / F.col("_sma_n")
    scored = trends.select(
        "meter_id",
        micro_to_kwh("_s", "_r").alias("_actual"),
        F.lag(sma).over(w).alias("_forecast"),
    ).where(F.col("_forecast").isNotNull() & (F.col("_actual") > 0))
    return scored.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("days_scored"),
        (F.avg(F.abs(F.col("_actual") - F.col("_forecast")) / F.col("_actual")) * 100).alias("mape"),
        F.avg(F.col("_forecast") - F.col("_actual")).alias("bias_kwh"),
    )


WEEK = 168  # hours


def week_ahead_city_load(silver: DataFrame, weeks: int = 8) -> DataFrame:
    """Each city's expected load for every hour of the coming week, after a backtest over the last one.

    An hour's forecast is the median of the city's load in that hour of the week
    over the latest ``weeks``, so single spikes and outages do not carry over;
    weeks before the city's first reading do not count.  A city with less than a
    week of history gets its mean load, and one without any 0.  Backtest hours
    (``is_backtest``) only draw on weeks before them.  The work is done on one row
    per city and hour.
    """

    def later(hours: F.Column | int, start: F.Column) -> F.Column:
        return F.timestamp_add("HOUR", hours if isinstance(hours, F.Column) else F.lit(hours), start)

    loads = silver.groupBy("city", hour_start("timestamp").alias("hour_start")).agg(*energy("_load"))
    loads = loads.select("city", "hour_start", kwh("_load").alias("load")).checkpoint()
    end = later(1, F.lit(loads.agg(F.max("hour_start")).first()[0]).cast("timestamp_ntz"))
    cut = later(-WEEK, end)

    cities = loads.groupBy("city").agg(
        F.min("hour_start").alias("first"),
        F.sum("load").alias("total"),
        F.sum(F.when(F.col("hour_start") < cut, F.col("load"))).alias("total_at_cut"),
    )
    hours = F.explode(F.sequence(F.lit(-WEEK), F.lit(WEEK - 1))).alias("k")
    targets = cities.select("*", hours).withColumn("hour_start", later(F.col("k"), end)).drop("k")
    actual = loads.withColumnRenamed("load", "actual")
    back = F.explode(F.sequence(F.lit(WEEK), F.lit(weeks * WEEK), F.lit(WEEK))).alias("k")
    past = loads.select("city", "hour_start", F.col("load").alias("past"), back)
    past = past.withColumn("hour_start", later(F.col("k"), F.col("hour_start"))).drop("k")
    stacked = targets.unionByName(actual, allowMissingColumns=True).unionByName(past, allowMissingColumns=True)
    rows = stacked.groupBy("city", "hour_start").agg(  # not a join, so that a NULL city is a city too
        *(F.max(c).alias(c) for c in ("first", "total", "total_at_cut", "actual")), F.collect_list("past").alias("past")
    ).where("first is not null")

    is_backtest = F.col("hour_start") < end
    known_weeks = F.least(F.lit(weeks), F.floor(F.timestamp_diff("HOUR", F.col("first"), F.col("hour_start")) / WEEK))
    silent = F.array_repeat(F.lit(0.0), (known_weeks - F.size("past")).cast("int"))  # weeks without a reading in that hour
    ranked = F.array_sort(F.concat("past", silent))
    middle = [F.try_element_at(ranked, F.floor((F.size(ranked) + k) / 2).cast("int")) for k in (1, 2)]
    known_hours = F.timestamp_diff("HOUR", F.col("first"), F.when(is_backtest, cut).otherwise(end))
    mean = F.when(known_hours > 0, F.when(is_backtest, F.col("total_at_cut")).otherwise(F.col("total")) / known_hours)
    expected = F.when(known_weeks > 0, (middle[0] + middle[1]) / 2).otherwise(mean)
    return rows.select(
        "city",
        "hour_start",
        is_backtest.alias("is_backtest"),
        F.when(is_backtest, F.coalesce("actual", F.lit(0.0))).alias("actual_kwh"),
        F.coalesce(expected, F.lit(0.0)).alias("forecast_kwh"),
    )
