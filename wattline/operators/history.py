"""Time-completion and as-of views of the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.config import DEFAULT, Thresholds
from wattline.functions.calendar import epoch_seconds, hour_start
from wattline.functions.exact import micro_to_kwh, rest_of, to_micro
from wattline.functions.parsing import is_finite_non_negative
from wattline.operators import clean


def fill_absent_hours(filled: DataFrame, max_gap: int = 24) -> DataFrame:
    """Add rows for absent clock hours between a meter's readings, from the latest earlier reading.

    A run of consecutive absent hours is filled only when it is at most
    ``max_gap`` hours long; each generated row sits at the whole hour and
    carries the household and value of the reading before the gap.  The
    generated rows per gap are bounded by ``max_gap``.
    """
    w = Window.partitionBy("meter_id").orderBy("timestamp")
    h = hour_start("timestamp")
    nxt = F.lead(h).over(w)
    base = filled.select(
        "meter_id", "household_id", "timestamp", "units_consumed", "is_imputed", F.lit(False).alias("is_filled")
    )
    gaps = filled.select(
        "meter_id",
        "household_id",
        "units_consumed",
        h.alias("_h"),
        nxt.alias("_next"),
    ).withColumn("_absent", ((epoch_seconds("_next") - epoch_seconds("_h")) / 3600 - 1).cast("int"))
    to_fill = gaps.where((F.col("_absent") >= 1) & (F.col("_absent") <= max_gap))
    made = to_fill.select(
        "meter_id",
        "household_id",
        F.explode(F.sequence(F.lit(1), F.col("_absent"))).alias("_k"),
        "_h",
        "units_consumed",
    ).select(
        "meter_id",
        "household_id",
        F.timestamp_add("HOUR", F.col("_k"), F.col("_h")).alias("timestamp"),
        "units_consumed",
        F.lit(True).alias("is_imputed"),
        F.lit(True).alias("is_filled"),
    )
    return base.unionByName(made)


def readings_as_of(raw: DataFrame, as_of, params: Thresholds = DEFAULT) -> DataFrame:
    """Cleaned readings as they were known at ``as_of``: only rows that had arrived by then."""
    cutoff = F.lit(as_of).cast("timestamp_ntz") if not isinstance(as_of, F.Column) else as_of
    known = raw.where(F.col("ingested_at").cast("timestamp_ntz") <= cutoff)
    return clean.clean_readings(known, params)


def daily_totals(clean_rows: DataFrame) -> DataFrame:
    """Per meter and wall-clock date: readings and total kWh (exact helper ``_s``)."""
    g = clean_rows.groupBy("meter_id", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("_micro").alias("_s"), F.sum("_rest").alias("_r")
    )
    return g.select("meter_id", "date", "readings", micro_to_kwh("_s", "_r").alias("total_kwh"), "_s", "_r")


def daily_totals_as_of(raw: DataFrame, as_of, params: Thresholds = DEFAULT) -> DataFrame:
    """Daily meter totals reproduced from the rows that had arrived by ``as_of``."""
    return daily_totals(readings_as_of(raw, as_of, params)).drop("_s", "_r")


def _ceil_day(ts: F.Column) -> F.Column:
    """The first date whose midnight is at or after ``ts``."""
    d = F.to_date(ts)
    at_midnight = F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd 00:00:00")) == ts
    return F.when(at_midnight, d).otherwise(F.date_add(d, 1))


def reading_versions(parsed: DataFrame, close_after_hours: int = 6) -> DataFrame:
    """Each reading's successive states, with the close days during which each state was current.

    A state (version) is the winning copy among those delivered at one
    ingestion time.  Day d closes at d + 1 day + ``close_after_hours``; a
    version is current for close days in [``_from_day``, ``_until_day``),
    the latter NULL while it is still current.
    """
    offset = 24 + close_after_hours
    # Among copies that arrived together the largest value wins, and as a plain number it aggregates without sorting.
    v = parsed.groupBy("meter_id", "timestamp", "ingested_at").agg(F.max("units_consumed_raw").alias("units_consumed_raw"))
    w = Window.partitionBy("meter_id", "timestamp").orderBy("ingested_at")
    nxt = F.lead("ingested_at").over(w)
    return v.select(
        "meter_id",
        "timestamp",
        "units_consumed_raw",
        _ceil_day(F.timestamp_add("HOUR", F.lit(-offset), F.col("ingested_at").cast("timestamp_ntz"))).alias("_from_day"),
        F.when(
            nxt.isNotNull(), _ceil_day(F.timestamp_add("HOUR", F.lit(-offset), nxt.cast("timestamp_ntz")))
        ).alias("_until_day"),
    ).where(F.col("_until_day").isNull() | (F.col("_until_day") > F.col("_from_day")))


def first_closed_totals(parsed: DataFrame, close_after_hours: int = 6, params: Thresholds = DEFAULT) -> DataFrame:
    """Per meter-day: readings and exact total (``_s``) as known when the day closed.

    The day's readings are the versions current at its close; invalid ones
    are filled from the last valid reading before them as known at that
    close - from earlier in the day, else from earlier days (``carry``),
    else ``fill_value``.  The carry of earlier days comes from a running
    maximum over the days each valid version entered (final versions) and
    from the bounded day ranges of superseded ones, so no day re-reads the
    history.
    """
    versions = reading_versions(parsed, close_after_hours).withColumn(
        "is_valid", is_finite_non_negative("units_consumed_raw")
    )
    day = F.to_date("timestamp")
    current = versions.where(
        (F.col("_from_day") <= day) & (F.col("_until_day").isNull() | (day < F.col("_until_day")))
    ).withColumn("date", day)
    queries = current.select("meter_id", "date").distinct()

    valid = versions.where("is_valid").withColumn(
        "_enter", F.greatest(F.date_add(day, 1), F.col("_from_day"))
    ).withColumn("_key", F.struct(F.col("timestamp").alias("t"), F.col("units_consumed_raw").alias("v")))
    final_entries = (
        valid.where(F.col("_until_day").isNull())
        .groupBy("meter_id", F.col("_enter").alias("date"))
        .agg(F.max("_key").alias("_key"))
        .withColumn("_q", F.lit(1))
    )
    sweep = final_entries.unionByName(queries.withColumn("_key", F.lit(None).cast(final_entries.schema["_key"].dataType)).withColumn("_q", F.lit(2)))
    running = Window.partitionBy("meter_id").orderBy("date", "_q").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry_final = sweep.withColumn("_carry", F.max("_key").over(running)).where(F.col("_q") == 2).select(
        "meter_id", "date", "_carry"
    )
    superseded = valid.where(F.col("_until_day").isNotNull() & (F.col("_enter") < F.col("_until_day"))).select(
        "meter_id",
        F.explode(F.sequence(F.col("_enter"), F.date_sub(F.col("_until_day"), 1))).alias("date"),
        "_key",
    )
    carry_old = superseded.groupBy("meter_id", "date").agg(F.max("_key").alias("_old"))
    carry = carry_final.join(carry_old, ["meter_id", "date"], "left").select(
        "meter_id", "date", F.greatest("_carry", "_old").alias("_carry")
    )

    in_day = Window.partitionBy("meter_id", "date").orderBy("timestamp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_valid = F.last(F.when(F.col("is_valid"), F.col("units_consumed_raw")), ignorenulls=True).over(in_day)
    filled = current.join(carry, ["meter_id", "date"], "left").withColumn(
        "units_consumed",
        F.when(F.col("is_valid"), F.col("units_consumed_raw")).otherwise(
            F.coalesce(last_valid, F.col("_carry.v"), F.lit(float(params.fill_value)))
        ),
    )
    return filled.groupBy("meter_id", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(to_micro("units_consumed")).alias("_s"),
        F.sum(rest_of("units_consumed", to_micro("units_consumed"))).alias("_r"),
    )


def daily_restatements(raw: DataFrame, close_after_hours: int = 6, tolerance_micro: int = 500) -> DataFrame:
    """Meter-days whose final total differs from the total known when the day closed.

    Listed when the day had no reading at its close, or when the totals
    differ by more than ``tolerance_micro`` micro-kWh (0.0005 kWh).
    """
    parsed = clean.parse_readings(raw)
    first = first_closed_totals(parsed, close_after_hours).select(
        "meter_id", "date", F.col("readings").alias("first_readings"), F.col("_s").alias("_fs"), F.col("_r").alias("_fr")
    )
    final = daily_totals(clean.clean_readings(raw)).select(
        "meter_id", "date", F.col("readings").alias("final_readings"), F.col("_s").alias("_ls"), F.col("_r").alias("_lr")
    )
    both = final.join(first, ["meter_id", "date"], "left")
    moved = (F.abs(F.col("_ls") - F.col("_fs")) > tolerance_micro) | (F.col("_lr") != F.col("_fr"))
    changed = F.col("_fs").isNull() | moved
    return both.where(changed).select(
        "meter_id",
        "date",
        "first_readings",
        "final_readings",
        micro_to_kwh("_fs", "_fr").alias("first_total"),
        micro_to_kwh("_ls", "_lr").alias("final_total"),
        micro_to_kwh(
            F.coalesce(F.col("_ls") - F.col("_fs"), F.col("_ls")), F.coalesce(F.col("_lr") - F.col("_fr"), F.col("_lr"))
        ).alias("delta_kwh"),
    )
