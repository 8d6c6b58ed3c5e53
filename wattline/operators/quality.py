"""Data-quality audits: rejects, repeats, corrections, gaps, lateness and coverage.

Every audit is an aggregate with a map-side combine, so a file, meter or
household holding a large share of the rows is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.calendar import epoch_seconds, hour_start, month_key
from wattline.functions.exact import micro_to_kwh
from wattline.functions.parsing import parse_wallclock
from wattline.operators.clean import by_meter_rows, latest_copy_key, reject_reason

def silver_counts() -> dict[str, F.Column]:
    """Conditions counted per Silver row: invalid, imputed and each rule flag."""
    return {
        "invalid": ~F.col("is_valid"),
        "imputed": F.col("is_imputed"),
        "spikes": F.col("is_spike"),
        "zero_extended": F.col("is_zero_extended"),
        "deviations": F.col("is_deviation"),
    }


def _count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def duplicate_conflicts(parsed: DataFrame) -> DataFrame:
    """(meter_id, timestamp) delivered more than once: copies, distinct values and the kept value.

    NULL and NaN each count as one value; the kept value is the copy the
    de-duplication keeps.
    """
    g = parsed.groupBy("meter_id", "timestamp").agg(
        F.count(F.lit(1)).alias("copies"),
        (
            F.countDistinct("units_consumed_raw")
            + F.max(F.col("units_consumed_raw").isNull().cast("int"))
        ).alias("distinct_values"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min(latest_copy_key()).alias("_k"),
    )
    return g.where(F.col("copies") >= 2).select(
        "meter_id",
        "timestamp",
        "copies",
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        "first_ingested_at",
        "last_ingested_at",
        F.col("_k.units_consumed_raw").alias("kept_value"),
        (F.col("distinct_values") > 1).alias("is_conflict"),
    )


def quality_summary(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """One row of cleaning and detection counts.

    Two single-row aggregates - one over the raw rows, one over Silver - are
    stacked and folded into one row.
    """
    raw_counts = raw.select(reject_reason().alias("_r")).agg(
        _count_if(F.col("_r").isNotNull()).alias("rejected_rows"),
        _count_if(F.col("_r").isNull()).alias("_parsed_rows"),
    )
    silver_totals = silver.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[_count_if(c).alias(f"{n}_rows") for n, c in silver_counts().items()],
    )
    stacked = raw_counts.unionByName(silver_totals, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["total_rows"] + [f"{n}_rows" for n in silver_counts()] + ["rejected_rows", "_parsed_rows"]]
    )
    return stacked.select(
        "total_rows",
        F.col("invalid_rows"),
        F.col("imputed_rows"),
        F.col("spikes_rows").alias("spike_rows"),
        F.col("zero_extended_rows"),
        F.col("deviations_rows").alias("deviation_rows"),
        "rejected_rows",
        (F.col("_parsed_rows") - F.col("total_rows")).alias("duplicate_rows"),
    )


def value_lineage(clean: DataFrame) -> DataFrame:
    """For every cleaned reading, the delivered copy it was kept from and the one its value came from.

    A valid reading's value is its own; a filled one carries that of the meter's
    latest earlier valid reading; without one there is no origin.
    """
    own = F.struct(
        F.col("timestamp").alias("at"), F.col("ingested_at").alias("arrived"), F.col("source_file").alias("file")
    )
    origin = F.last(F.when(F.col("is_valid"), own), ignorenulls=True).over(by_meter_rows())
    return clean.withColumn("_origin", origin).select(
        "meter_id",
        "timestamp",
        "units_consumed",
        "is_imputed",
        F.col("ingested_at").alias("_ingestion_time"),
        F.col("source_file").alias("_source_file"),
        F.col("_origin.at").alias("value_timestamp"),
        F.col("_origin.arrived").alias("value_ingestion_time"),
        F.col("_origin.file").alias("value_source_file"),
    )


def late_share_by_bound(parsed: DataFrame, bounds_days: tuple[int, ...] = (1, 3, 7, 14)) -> DataFrame:
    """Share of arrivals per gateway and reading date that come later than each of several bounds.

    Every delivered copy counts, since a stream meets them all. The gateway is
    the part of the file's path that is ``gw-`` and digits.
    """
    delay = epoch_seconds("ingested_at") - epoch_seconds("timestamp")
    gateway = F.regexp_extract("source_file", r"(?:^|/)(gw-[0-9]+)/", 1)
    g = parsed.groupBy(F.when(gateway != "", gateway).alias("gateway"), F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.max(delay).alias("max_delay_s"),
        *[_count_if(delay > days * 86400).alias(f"_late{days}") for days in bounds_days],
    )
    bounds = F.array(*[F.struct(F.lit(d).alias("days"), F.col(f"_late{d}").alias("late")) for d in bounds_days])
    return g.withColumn("_b", F.explode(bounds)).select(
        "gateway",
        "date",
        F.col("_b.days").alias("bound_days"),
        "arrivals",
        F.col("_b.late").alias("late_arrivals"),
        (F.col("_b.late") / F.col("arrivals")).alias("late_share"),
        "max_delay_s",
    )


def unmatched_households(silver: DataFrame, households: DataFrame) -> DataFrame:
    """Households that send readings but have no row in the household export.

    Silver is aggregated per household first (combined map-side, so the bulk
    account costs one row per task); only that small result meets the anti-join.
    """
    per_household = silver.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("meter_id").alias("meters"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        micro_to_kwh(F.sum("_micro"), F.sum("_rest")).alias("kwh"),
    )
    known = households.where(F.col("household_id").isNotNull()).select("household_id").distinct()
    return per_household.join(known, "household_id", "left_anti")


def meter_household_changes(deduped: DataFrame) -> DataFrame:
    """Consecutive readings of a meter whose household differs: one row per move."""
    w = Window.partitionBy("meter_id").orderBy("timestamp")
    prev = F.lag("household_id").over(w)
    return (
        deduped.select("meter_id", "timestamp", "household_id", prev.alias("_prev"))
        .where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("household_id")))
        .select(
            "meter_id",
            F.col("timestamp").alias("changed_at"),
            F.col("_prev").alias("from_household"),
            F.col("household_id").alias("to_household"),
        )
    )


def meter_health_scorecard(parsed: DataFrame, silver: DataFrame) -> DataFrame:
    """Per meter: readings, duplicates, invalid and flagged counts, span and households."""
    per_meter = silver.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("readings"),
        *[_count_if(c).alias(n) for n, c in silver_counts().items()],
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.countDistinct("household_id").alias("households"),
    )
    parsed_rows = parsed.groupBy("meter_id").agg(F.count(F.lit(1)).alias("_parsed"))
    return per_meter.join(parsed_rows, "meter_id", "left").select(
        "meter_id",
        "readings",
        (F.col("_parsed") - F.col("readings")).alias("duplicates"),
        "invalid",
        "imputed",
        "spikes",
        "zero_extended",
        "deviations",
        "first_ts",
        "last_ts",
        "households",
        (F.col("invalid") / F.col("readings")).alias("invalid_share"),
    )


def ingestion_file_audit(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, rejects, exact repeats, meters, time range, arrival and lag.

    Rows are first collapsed to distinct six-column rows with a count (exact
    repeats combine map-side), then folded per file.
    """
    cols = ["meter_id", "household_id", "timestamp", "units_consumed", "source_file", "ingested_at"]
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    ts = parse_wallclock("timestamp")
    lag_h = (epoch_seconds(F.col("ingested_at").cast("timestamp_ntz")) - epoch_seconds(ts)) / F.lit(3600.0)
    per_file = distinct_rows.select(
        "source_file",
        "meter_id",
        "ingested_at",
        "_copies",
        reject_reason().isNotNull().alias("_rejected"),
        ts.alias("_ts"),
        lag_h.alias("_lag_h"),
    ).groupBy("source_file").agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.when(F.col("_rejected"), F.col("_copies")).otherwise(F.lit(0))).alias("rejected"),
        F.count(F.lit(1)).alias("_distinct"),
        F.countDistinct("meter_id").alias("meters"),
        F.min("_ts").alias("min_ts"),
        F.max("_ts").alias("max_ts"),
        F.min("ingested_at").alias("arrived_at"),
        F.max("_lag_h").alias("max_lag_h"),
    )
    return per_file.select(
        "source_file",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("rejected").cast("bigint").alias("rejected"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("exact_repeats"),
        "meters",
        "min_ts",
        "max_ts",
        "arrived_at",
        "max_lag_h",
    )


def arrival_lag_summary(parsed: DataFrame, late_after_s: int = 86400) -> DataFrame:
    """Per meter and reading date: how late readings first arrived, and how many were resent."""
    per_reading = parsed.groupBy("meter_id", "timestamp").agg(
        F.min("ingested_at").alias("_first"), F.count(F.lit(1)).alias("_copies")
    )
    lag = epoch_seconds(F.col("_first").cast("timestamp_ntz")) - epoch_seconds("timestamp")
    return (
        per_reading.withColumn("_lag", lag)
        .groupBy("meter_id", F.to_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("_lag").alias("mean_lag_s"),
            F.max("_lag").cast("bigint").alias("max_lag_s"),
            _count_if(F.col("_lag") > late_after_s).alias("late_readings"),
            _count_if(F.col("_copies") > 1).alias("resent_readings"),
        )
    )


def meter_gap_report(deduped: DataFrame) -> DataFrame:
    """Consecutive readings of a meter more than one hour apart, with the hours missing between."""
    w = Window.partitionBy("meter_id").orderBy("timestamp")
    nxt = F.lead("timestamp").over(w)
    gap_s = epoch_seconds("first_after") - epoch_seconds("last_before")
    return (
        deduped.select("meter_id", F.col("timestamp").alias("last_before"), nxt.alias("first_after"))
        .where(F.col("first_after").isNotNull())
        .where(gap_s > 3600)
        .select("meter_id", "last_before", "first_after", (gap_s / F.lit(3600.0) - 1).alias("gap_hours"))
    )


def meter_completeness_monthly(deduped: DataFrame) -> DataFrame:
    """Share of a meter's expected clock hours, per month of its active span, that hold a reading."""
    hours = deduped.select("meter_id", hour_start("timestamp").alias("_h"))
    covered = hours.groupBy("meter_id", month_key("_h").alias("month")).agg(
        F.countDistinct("_h").alias("covered_hours")
    )
    span = hours.groupBy("meter_id").agg(F.min("_h").alias("_first"), F.max("_h").alias("_last"))
    month_start = F.to_timestamp_ntz(F.concat(F.col("month"), F.lit("-01 00:00:00")))
    months = span.select(
        "meter_id",
        "_first",
        "_last",
        F.explode(
            F.sequence(F.trunc(F.to_date("_first"), "month"), F.trunc(F.to_date("_last"), "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("_m"),
    ).withColumn("month", F.date_format("_m", "yyyy-MM"))
    lo = F.greatest(F.col("_first"), month_start)
    hi = F.least(F.col("_last"), F.timestamp_add("HOUR", F.lit(-1), F.timestamp_add("MONTH", F.lit(1), month_start)))
    expected = ((epoch_seconds(hi) - epoch_seconds(lo)) / 3600 + 1).cast("bigint")
    return (
        months.select("meter_id", "month", expected.alias("expected_hours"))
        .join(covered, ["meter_id", "month"], "left")
        .select(
            "meter_id",
            "month",
            "expected_hours",
            F.coalesce(F.col("covered_hours"), F.lit(0)).cast("bigint").alias("covered_hours"),
            (F.coalesce(F.col("covered_hours"), F.lit(0)) / F.col("expected_hours")).alias("completeness"),
        )
    )


def household_conflicts(households: DataFrame, dimension: DataFrame) -> DataFrame:
    """Households whose export rows disagree, with the city the dimension keeps."""
    version = F.struct("city", "house_type", "avg_daily_consumption")
    g = households.where(F.col("household_id").isNotNull()).groupBy("household_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(version).alias("distinct_versions"),
        F.countDistinct("city").alias("cities"),
    )
    kept = dimension.select("household_id", F.col("city").alias("kept_city"))
    return g.where(F.col("distinct_versions") > 1).join(kept, "household_id", "left").select(
        "household_id", "rows", "distinct_versions", "cities", "kept_city"
    )
