"""Anomaly rules over each meter's cleaned series.

All rules read ``units_consumed`` as exact micro-kWh (``_micro``) and order
each meter's readings by ``_es``; the windows share one hash partitioning by
``meter_id``, so a Silver build shuffles the readings once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.config import DEFAULT, Thresholds
from wattline.functions.calendar import hour_of_week
from wattline.functions.exact import MICRO, micro_to_kwh, wide


def _dec(x: float) -> F.Column:
    return F.lit(Decimal(repr(float(x))))


def rolling_window_stats(df: DataFrame, params: Thresholds = DEFAULT) -> DataFrame:
    """Add ``readings_in_window``, ``_win_sum``, ``_win_rest`` and ``rolling_avg_7d``.

    The window of a reading at t holds the meter's readings in
    [t - lookback, t - 1 s]: the previous days by wall-clock time, never the
    reading itself.  It is computed as the difference of two running sums
    (everything up to t - 1 s, minus everything up to t - lookback - 1 s),
    which Spark evaluates incrementally - no per-row re-aggregation of the
    frame - and exactly, since the sums are whole micro-kWh.  The frames
    order by ``timestamp``, the order the de-duplication already produced.
    """

    def running(fn: str, upto_s: int, of: str = "_micro") -> F.Column:
        return F.expr(
            f"{fn}({of}) OVER (PARTITION BY meter_id ORDER BY timestamp "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{upto_s}' SECOND PRECEDING)"
        )

    old = params.lookback_s + 1
    n = F.coalesce(running("count", 1), F.lit(0)) - F.coalesce(running("count", old), F.lit(0))
    s = F.coalesce(running("sum", 1), F.lit(0)) - F.coalesce(running("sum", old), F.lit(0))
    r = F.coalesce(running("sum", 1, "_rest"), F.lit(0.0)) - F.coalesce(running("sum", old, "_rest"), F.lit(0.0))
    return (
        df.withColumn("readings_in_window", n)
        .withColumn("_win_sum", s)
        .withColumn("_win_rest", r)
        .withColumn("rolling_avg_7d", trailing_mean())
    )


def trailing_mean() -> F.Column:
    """The mean of a reading's trailing window; NULL for an empty one."""
    exact = F.col("_win_sum").cast("double") / F.col("readings_in_window") / F.lit(float(MICRO))
    return F.when(F.col("readings_in_window") > 0, exact + F.col("_win_rest") / F.col("readings_in_window"))


def above_mean(factor: F.Column) -> F.Column:
    """Whether a reading is above ``factor`` x its trailing mean: x n > factor S."""
    n = F.col("readings_in_window")
    exact = wide("_micro") * wide(n) > factor * wide("_win_sum")
    rough = F.col("units_consumed") * n > factor.cast("double") * micro_to_kwh("_win_sum", "_win_rest")
    return F.when((F.col("_rest") == 0) & (F.col("_win_rest") == 0), exact).otherwise(rough)


def spike_flags(df: DataFrame, params: Thresholds = DEFAULT) -> DataFrame:
    """Add ``is_spike``: strictly above factor x the trailing mean, compared exactly.

    ``x * n > factor * window_sum`` on whole micro-kWh; an empty (or too
    short) window never flags, and any positive value over a zero mean does.
    """
    enough = F.col("readings_in_window") >= params.spike_min_history
    return df.withColumn("is_spike", F.coalesce(enough & above_mean(_dec(params.spike_factor)), F.lit(False)))


def zero_run_ids(df: DataFrame, params: Thresholds = DEFAULT) -> DataFrame:
    """Add ``_run``: the running count of readings that end a zero run, constant along a run.

    These are the non-zero ones and, with ``zero_run_max_gap_s``, those that come later after the one before.
    """
    rows = (
        Window.partitionBy("meter_id")
        .orderBy("timestamp")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ends = F.col("units_consumed") != 0
    if params.zero_run_max_gap_s is not None:
        before = F.lag("_es").over(Window.partitionBy("meter_id").orderBy("timestamp"))
        df = df.withColumn("_gap", F.coalesce(F.col("_es") - before, F.lit(0)))
        ends |= F.col("_gap") > params.zero_run_max_gap_s
    return df.withColumn("_run", F.count(F.when(ends, F.lit(1))).over(rows)).drop("_gap")


def zero_extended_flags(df: DataFrame, params: Thresholds = DEFAULT) -> DataFrame:
    """Add ``is_zero_extended``: the reading is zero and its run has at least ``zero_run_length`` zeros.

    Runs count readings, not hours.  The run
    window is (meter_id, run id), a refinement of the meter partitioning, so
    it adds a sort but no shuffle.
    """
    with_runs = zero_run_ids(df, params)
    zeros = F.sum(F.when(F.col("units_consumed") == 0, F.lit(1)).otherwise(F.lit(0))).over(
        Window.partitionBy("meter_id", "_run")
    )
    return with_runs.withColumn(
        "is_zero_extended", (F.col("units_consumed") == 0) & (zeros >= params.zero_run_length)
    ).drop("_run")


def hour_of_week_stats(df: DataFrame) -> DataFrame:
    """Add ``hour_of_week`` and the group count, sum and sum of squares over the meter's whole history."""
    grp = Window.partitionBy("meter_id", "hour_of_week")
    return (
        df.withColumn("hour_of_week", hour_of_week("timestamp"))
        .withColumn("_how_n", F.count(F.lit(1)).over(grp))
        .withColumn("_how_s", F.sum("_micro").over(grp))
        .withColumn("_how_q", F.sum(wide("_micro") * wide("_micro")).over(grp))
        .withColumn("_how_r", F.sum("_rest").over(grp))
        .withColumn("_how_p", F.sum(rest_of_square()).over(grp))
    )


def rest_of_square() -> F.Column:
    """The square of a reading less that of its whole micro-kWh, in kWh."""
    return F.col("_rest") * (F.col("_rest") + 2 * micro_to_kwh("_micro"))


def deviation_test(x, n, s, q, k: float) -> F.Column:
    """|x - mean| > k * std_pop with std_pop > 0, exactly: (n x - S)^2 > k^2 (n Q - S^2) > 0."""
    spread = wide(n) * wide(q) - wide(s) * wide(s)
    diff = wide(n) * wide(x) - wide(s)
    k2 = Decimal(repr(float(k))) ** 2
    return F.coalesce((spread > 0) & (diff * diff > F.lit(k2) * spread), F.lit(False))


def deviates(params: Thresholds = DEFAULT) -> F.Column:
    """Whether a reading lies outside the band of its ``hour_of_week_stats``."""
    exact = deviation_test("_micro", "_how_n", "_how_s", "_how_q", params.deviation_k)
    n, mean = F.col("_how_n"), micro_to_kwh("_how_s", "_how_r") / F.col("_how_n")
    variance = (F.col("_how_q").cast("double") / float(MICRO) ** 2 + F.col("_how_p")) / n - mean * mean
    far = F.abs(F.col("units_consumed") - mean) > params.deviation_k * F.sqrt(variance)
    rough = F.coalesce((variance > 0) & far, F.lit(False))
    ordinary = (F.col("_how_r") == 0) & (F.col("_how_p") == 0)
    return F.when(ordinary, exact).otherwise(rough)


def deviation_flags(df: DataFrame, params: Thresholds = DEFAULT) -> DataFrame:
    """Add ``hour_of_week`` and ``is_deviation`` against the meter's hour-of-week profile.

    The profile includes every reading of the meter, earlier and later; groups
    of fewer than six readings can never exceed two population deviations.
    """
    return (
        hour_of_week_stats(df)
        .withColumn("is_deviation", deviates(params))
        .drop("_how_n", "_how_s", "_how_q", "_how_r", "_how_p")
    )


def hour_of_week_baseline(clean: DataFrame) -> DataFrame:
    """One row per (meter_id, hour_of_week): count, mean and population std of units_consumed.

    Grouped from exact sums: mean = S / n and std = sqrt(n Q - S^2) / n.
    """
    g = clean.withColumn("hour_of_week", hour_of_week("timestamp")).groupBy(
        "meter_id", "hour_of_week"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_micro").alias("_s"),
        F.sum(wide("_micro") * wide("_micro")).alias("_q"),
        F.sum("_rest").alias("_r"),
        F.sum(rest_of_square()).alias("_p"),
        F.stddev_pop("units_consumed").alias("_std"),
    )
    spread = (wide("n") * wide("_q") - wide("_s") * wide("_s")).cast("double")
    exact = F.sqrt(spread) / F.col("n") / F.lit(float(MICRO))
    return g.select(
        "meter_id",
        "hour_of_week",
        "n",
        (F.col("_s").cast("double") / F.col("n") / F.lit(float(MICRO)) + F.col("_r") / F.col("n")).alias("mean"),
        F.when((F.col("_r") == 0) & (F.col("_p") == 0), exact).otherwise(F.col("_std")).alias("std_pop"),
    )


def extended_zero_runs(clean: DataFrame, params: Thresholds = DEFAULT, *more: F.Column) -> DataFrame:
    """One row per run of at least ``zero_run_length`` consecutive zero readings per meter.

    ``more`` are further aggregates over the readings of a run.
    """
    runs = zero_run_ids(clean, params).where(F.col("units_consumed") == 0)
    return (
        runs.groupBy("meter_id", "_run")
        .agg(
            F.min("timestamp").alias("run_start"),
            F.max("timestamp").alias("run_end"),
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(~F.col("is_valid"), F.lit(1))).alias("invalid_readings"),
            F.min_by("household_id", "_es").alias("_first_household"),
            *more,
        )
        .where(F.col("readings") >= params.zero_run_length)
    )


def detect_anomalies(clean: DataFrame, params: Thresholds = DEFAULT) -> DataFrame:
    """Apply the three rules: spikes, extended zero runs and hour-of-week deviations."""
    flagged = spike_flags(rolling_window_stats(clean, params), params)
    flagged = zero_extended_flags(flagged, params)
    return deviation_flags(flagged, params)
