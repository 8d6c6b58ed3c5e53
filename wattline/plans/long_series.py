"""Clean and flag series that are too long for one task, such as meters that send every second.

The usual plan keeps a meter's whole history in one task.  Here a meter is cut into
days, and every task holds whole days only.  What a day needs to know of the others
(the last valid value, running sums, a zero run that began earlier, the usual value
of an hour) comes from one small row per day or hour, combined in time order.  The
rules are those of ``operators.detect`` and the results are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.config import DEFAULT, Thresholds
from wattline.functions.calendar import hour_of_week
from wattline.functions.exact import rest_of, to_micro, wide
from wattline.operators import clean, detect

BLOCK = ("meter_id", "_day")

COLUMNS = (
    "meter_id", "timestamp", "units_consumed_raw", "units_consumed", "is_valid", "is_imputed", "rolling_avg_7d",
    "is_spike", "is_zero_extended", "is_deviation", "hour_of_week",
)


def silver_of_long_series(parsed: DataFrame, folder: str, params: Thresholds = DEFAULT) -> DataFrame:
    """Typed readings -> one clean, flagged reading per meter and time.

    Three intermediate tables go to ``folder`` in shared storage, so that later steps do
    not repeat earlier ones.  Time gaps never break a zero run here.
    """
    if params.zero_run_max_gap_s is not None:
        raise ValueError("zero runs that end at time gaps are not supported for long series")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return parsed.sparkSession.read.parquet(f"{folder}/{name}")

    latest = stored(latest_by_day(parsed), "latest")
    filled = stored(filled_by_day(latest, params), "filled")
    summed = stored(with_running_sums(filled, params), "summed")
    flagged = detect.spike_flags(summed.withColumn("rolling_avg_7d", detect.trailing_mean()), params)
    flagged = with_zero_runs(with_hour_of_week_stats(flagged), params)
    return flagged.withColumn("is_deviation", detect.deviates(params)).select(*COLUMNS)


def _before() -> Window:
    """The earlier days of a meter."""
    return Window.partitionBy("meter_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)


def latest_by_day(parsed: DataFrame) -> DataFrame:
    """The latest copy per meter and time, marked valid or invalid; household and file are left out, as no rule needs them."""
    copies = parsed.select("meter_id", "timestamp", "units_consumed_raw", "ingested_at").distinct()
    copies = copies.withColumn("_day", F.to_date("timestamp")).repartition(*BLOCK)
    return clean.validity_flags(clean.latest_of_copies(copies, within=("_day",))).drop("ingested_at")


def filled_by_day(latest: DataFrame, params: Thresholds) -> DataFrame:
    """Latest copies, with invalid readings filled from the same day or else from the last day that has a valid one."""
    value = F.col("units_consumed_raw")
    days = latest.groupBy(*BLOCK).agg(F.max_by(value, F.when(F.col("is_valid"), F.col("timestamp"))).alias("_last"))
    days = days.select(*BLOCK, F.last("_last", ignorenulls=True).over(_before()).alias("_carried"))
    so_far = Window.partitionBy(*BLOCK).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.coalesce(F.last(F.when(F.col("is_valid"), value), ignorenulls=True).over(so_far), F.col("_carried"))
    rows = latest.join(days, list(BLOCK)).withColumn("_known", known)
    return (
        rows.withColumn("units_consumed", F.coalesce("_known", F.lit(float(params.fill_value))))
        .withColumn("is_imputed", ~F.col("is_valid") & F.col("_known").isNotNull())
        .withColumn("_micro", to_micro("units_consumed"))
        .withColumn("_rest", rest_of("units_consumed", "_micro"))
        .drop("_known", "_carried")
    )


def with_running_sums(filled: DataFrame, params: Thresholds) -> DataFrame:
    """Add the sums of the trailing window and ``_run``, the number of readings above zero so far.

    Every reading enters the running sums at its own time and leaves them, as a
    second row with its sign turned, when the trailing window has passed it.
    """
    signed = {"_n": F.lit(1), "_m": F.col("_micro"), "_r": F.col("_rest")}
    enter = filled.withColumns(signed | {"_used": (F.col("units_consumed") != 0).cast("int"), "_enters": F.lit(True)})
    passed = F.timestamp_add("SECOND", F.lit(params.lookback_s + 1), F.col("timestamp"))
    leave = filled.select(
        "meter_id", passed.alias("timestamp"), F.to_date(passed).alias("_day"), *((-c).alias(n) for n, c in signed.items())
    ).withColumns({"_used": F.lit(0), "_enters": F.lit(False)})
    events = enter.unionByName(leave, allowMissingColumns=True).repartition(*BLOCK)
    sums = ("_n", "_m", "_r", "_used")
    days = events.groupBy(*BLOCK).agg(*(F.sum(c).alias(c) for c in sums))
    days = days.select(*BLOCK, *(F.coalesce(F.sum(c).over(_before()), F.lit(0)).alias(f"{c}_before") for c in sums))
    so_far = Window.partitionBy(*BLOCK).orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = {c: F.sum(c).over(so_far) + F.col(f"{c}_before") for c in sums}
    return (
        events.join(days, list(BLOCK))
        .withColumns(  # a reading is not part of its own window
            {
                "readings_in_window": total["_n"] - 1,
                "_win_sum": total["_m"] - F.col("_micro"),
                "_win_rest": total["_r"] - F.col("_rest"),
                "_run": total["_used"],
            }
        )
        .where("_enters")
        .select(*filled.columns, "readings_in_window", "_win_sum", "_win_rest", "_run")
    )


def with_zero_runs(rows: DataFrame, params: Thresholds) -> DataFrame:
    """Add ``is_zero_extended``; the length of a run that goes on over midnight is added up over its days.

    Only the first and the last run of a day can do that, so a day needs to know of two at most.
    """
    is_zero = F.col("units_consumed") == 0
    runs = rows.where(is_zero).groupBy(*BLOCK, "_run").agg(F.count("*").alias("_zeros"))
    whole = Window.partitionBy("meter_id", "_run")
    runs = runs.select(*BLOCK, "_run", F.sum("_zeros").over(whole).alias("_zeros"), F.count("*").over(whole).alias("_days"))
    joined = rows.join(by_day(runs.where("_days > 1"), "_run", "_zeros", name="_over_days"), list(BLOCK), "left")
    in_day = F.count_if(is_zero).over(Window.partitionBy(*BLOCK, "_run"))
    zeros = F.coalesce(F.try_element_at("_over_days", F.col("_run"))["_zeros"], in_day)
    return joined.withColumn("is_zero_extended", is_zero & (zeros >= params.zero_run_length)).drop("_over_days", "_run")


def with_hour_of_week_stats(rows: DataFrame) -> DataFrame:
    """Add ``hour_of_week`` and the sums of its readings over the meter's whole history."""
    rows = rows.withColumn("hour_of_week", hour_of_week("timestamp"))
    hours = rows.groupBy(*BLOCK, "hour_of_week").agg(
        F.count("*").alias("_how_n"),
        F.sum("_micro").alias("_how_s"),
        F.sum(wide("_micro") * wide("_micro")).alias("_how_q"),
        F.sum("_rest").alias("_how_r"),
        F.sum(detect.rest_of_square()).alias("_how_p"),
    )
    history = Window.partitionBy("meter_id", "hour_of_week")
    names = ("_how_n", "_how_s", "_how_q", "_how_r", "_how_p")
    hours = by_day(hours.withColumns({c: F.sum(c).over(history) for c in names}), "hour_of_week", *names, name="_hours")
    own = F.try_element_at("_hours", F.col("hour_of_week"))
    return rows.join(hours, list(BLOCK)).withColumns({c: own[c] for c in names}).drop("_hours")


def by_day(rows: DataFrame, key: str, *values: str, name: str) -> DataFrame:
    """One row per day of a meter, with a map from ``key`` to the values, for a few keys a day.

    Readings that are already together by day can be joined with it where they are.
    """
    entries = F.collect_list(F.struct(key, F.struct(*values)))
    return rows.groupBy(*BLOCK).agg(F.map_from_entries(entries).alias(name))
