"""Cleaning: type raw readings, quarantine rejects, keep the latest copy, validate and fill.

Every step is a lazy ``DataFrame -> DataFrame`` function.  The per-meter steps
are windows over ``meter_id``; the Silver plan hash-partitions by meter once
and every later window reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.config import DEFAULT, Thresholds
from wattline.functions.calendar import epoch_seconds
from wattline.functions.exact import rest_of, to_micro
from wattline.functions.parsing import (
    is_finite_non_negative,
    parse_number,
    parse_plain_number,
    parse_wallclock,
)

PARSED_COLUMNS = (
    "meter_id",
    "household_id",
    "timestamp",
    "units_consumed_raw",
    "ingested_at",
    "source_file",
)

REJECT_REASONS = ("missing_meter_id", "missing_household_id", "bad_timestamp")


def raw_from_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows in the raw-reading shape (``ingested_at``, ``source_file``)."""
    return bronze.select(
        "meter_id",
        "household_id",
        "timestamp",
        "units_consumed",
        F.col("_ingestion_time").alias("ingested_at"),
        F.col("_source_file").alias("source_file"),
    )


def reject_reason() -> Column:
    """The first failing check of a raw row, or NULL when the row can be typed."""
    return (
        F.when(F.col("meter_id").isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("household_id").isNull(), F.lit(REJECT_REASONS[1]))
        .when(parse_wallclock("timestamp").isNull(), F.lit(REJECT_REASONS[2]))
    )


def parse_readings(raw: DataFrame) -> DataFrame:
    """Raw string readings -> typed readings; rows without meter, household or valid time are dropped.

    ``timestamp`` parses only in the exact ``yyyy-MM-dd HH:mm:ss`` form;
    ``units_consumed_raw`` keeps NaN and infinities so validation can see them.
    Repeats are kept and ids are not trimmed.
    """
    ts = parse_wallclock("timestamp")
    return raw.select(
        "meter_id",
        "household_id",
        ts.alias("timestamp"),
        parse_number("units_consumed").alias("units_consumed_raw"),
        "ingested_at",
        "source_file",
    ).where(
        F.col("meter_id").isNotNull()
        & F.col("household_id").isNotNull()
        & F.col("timestamp").isNotNull()
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot become readings, each with the first reason it fails."""
    return (
        raw.select(
            "meter_id",
            "household_id",
            "timestamp",
            "units_consumed",
            "source_file",
            "ingested_at",
            reject_reason().alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def latest_copy_key() -> Column:
    """Sort key whose minimum is the copy to keep.

    Latest ingested_at first; then the larger value, ordering NULL < -inf <
    numbers < +inf < NaN; then the smaller household_id; then the smaller
    source_file.
    """
    ing = F.col("ingested_at").cast("timestamp_ntz")
    raw = F.col("units_consumed_raw")
    category = F.when(F.isnan(raw), F.lit(0)).when(raw.isNull(), F.lit(2)).otherwise(F.lit(1))
    return F.struct(
        ing.isNull().alias("ing_null"),
        (-F.unix_timestamp(ing)).alias("neg_ing_s"),
        (-F.date_part(F.lit("SECOND"), ing)).alias("neg_ing_frac"),
        category.alias("cat"),
        F.when(category == 1, -raw).alias("neg_raw"),
        F.col("household_id").isNull().alias("hh_null"),
        F.col("household_id").alias("household_id"),
        F.col("source_file").isNull().alias("src_null"),
        F.col("source_file").alias("source_file"),
        F.col("ingested_at").alias("ingested_at"),
        raw.alias("units_consumed_raw"),
    )


def latest_copy_order(columns: Sequence[str] = PARSED_COLUMNS) -> list[Column]:
    """Winner first, as a sort order (same ordering as ``latest_copy_key``).

    ``household_id`` and ``source_file`` come last and decide nothing but themselves and what
    follows them, so copies without ``source_file``, or without both, have the same winners.
    """
    latest = [F.col("ingested_at").desc_nulls_last(), F.col("units_consumed_raw").desc_nulls_last()]
    return latest + [F.col(c).asc_nulls_last() for c in ("household_id", "source_file") if c in columns]


def dedup_latest(parsed: DataFrame) -> DataFrame:
    """One reading per (meter_id, timestamp): the most recently ingested copy.

    A later invalid copy beats an earlier valid one - a resend is a
    correction.  Exact repeats are first collapsed by a hash aggregate that
    combines them map-side (a reading delivered a huge number of times
    shrinks to one row per task before any shuffle); the remaining copies
    are ranked in one window over the meter's partition.  The result is
    hash-partitioned by ``meter_id`` and sorted by (meter_id, timestamp), so
    every later per-meter window reuses both.
    """
    return latest_of_copies(distinct_copies_by_meter(parsed))


def distinct_copies_by_meter(parsed: DataFrame) -> DataFrame:
    """Typed readings with exact repeats collapsed (map-side), hash-partitioned by meter_id."""
    return parsed.dropDuplicates([c for c in PARSED_COLUMNS if c in parsed.columns]).repartition("meter_id")


def gathered_copies(parsed: DataFrame, partitions: int | None = None) -> DataFrame:
    """The same rows and partitioning as ``distinct_copies_by_meter``, from one shuffle instead of two.

    Repeats collapse in a hash aggregate after that shuffle, before anything is sorted.
    Spark chooses the number of partitions unless it is given.
    """
    by_meter = parsed.repartition("meter_id") if partitions is None else parsed.repartition(partitions, "meter_id")
    return by_meter.dropDuplicates([c for c in PARSED_COLUMNS if c in parsed.columns])


def latest_of_copies(copies: DataFrame, *first: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Keep the winning copy per (meter_id, timestamp) of copies partitioned by meter, or by meter and ``within``.

    Columns named in ``first`` decide before the order of arrival, the smallest value winning.
    """
    w = Window.partitionBy("meter_id", *within, "timestamp").orderBy(*first, *latest_copy_order(copies.columns))
    return copies.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def validity_flags(df: DataFrame, value_col: str = "units_consumed_raw") -> DataFrame:
    """Add ``is_valid``: not NULL, finite and at least 0 (zero is valid)."""
    return df.withColumn("is_valid", is_finite_non_negative(value_col))


def meter_order(df: DataFrame) -> DataFrame:
    """Add ``_es``, the zone-free epoch second used to order each meter's readings."""
    return df.withColumn("_es", epoch_seconds("timestamp"))


def by_meter_rows() -> Window:
    """Each meter's readings in time order, from the first up to the current one."""
    return (
        Window.partitionBy("meter_id")
        .orderBy("timestamp")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def forward_fill(df: DataFrame, params: Thresholds = DEFAULT) -> DataFrame:
    """Replace invalid readings by the meter's last valid value, however old.

    Needs ``is_valid`` and ``_es``.  ``is_imputed`` marks invalid readings
    that had an earlier valid one; leading invalid readings get
    ``params.fill_value`` and are not imputed.  Absent times are not created.
    """
    last_valid = F.last(
        F.when(F.col("is_valid"), F.col("units_consumed_raw")), ignorenulls=True
    ).over(by_meter_rows())
    return (
        df.withColumn("_filled", last_valid)
        .withColumn(
            "units_consumed",
            F.when(F.col("is_valid"), F.col("units_consumed_raw")).otherwise(
                F.coalesce(F.col("_filled"), F.lit(float(params.fill_value)))
            ),
        )
        .withColumn("is_imputed", ~F.col("is_valid") & F.col("_filled").isNotNull())
        .withColumn("_micro", to_micro("units_consumed"))
        .withColumn("_rest", rest_of("units_consumed", "_micro"))
        .drop("_filled")
    )


def clean_readings(
    raw: DataFrame, params: Thresholds = DEFAULT, with_source: bool = False, partitions: int | None = None
) -> DataFrame:
    """Raw readings -> de-duplicated, validated and forward-filled readings.

    After the de-duplication the readings are hash-partitioned by
    ``meter_id`` and sorted by time; the fill window (and every later
    per-meter window) reuses that partitioning and order.  Keeps the helper
    columns ``_es``, ``_micro`` and ``_rest`` for later per-meter rules.

    ``with_source`` keeps ``source_file``.  It is the longest column and no rule needs it,
    so otherwise it is left out before the readings are shuffled.
    """
    parsed = parse_readings(raw)
    copies = gathered_copies(parsed if with_source else parsed.drop("source_file"), partitions)
    return clean_copies(copies, params)


def clean_copies(copies: DataFrame, params: Thresholds = DEFAULT) -> DataFrame:
    """Meter-partitioned copies -> de-duplicated, validated and forward-filled readings."""
    deduped = meter_order(latest_of_copies(copies))
    return forward_fill(validity_flags(deduped), params)


FORWARD_FILL_COLUMNS = (
    "meter_id",
    "household_id",
    "timestamp",
    "units_consumed_raw",
    "is_valid",
    "units_consumed",
    "is_imputed",
)


def household_dimension(households: DataFrame) -> DataFrame:
    """One typed row per household_id.

    Of repeated rows the one with the smallest (city, house_type,
    avg_daily_consumption) strings wins, compared by code point with NULL
    after every value; this is an aggregate, so a household repeated many
    times is combined map-side before any shuffle.
    """
    key = F.struct(
        F.col("city").isNull().alias("n1"),
        F.col("city").alias("city"),
        F.col("house_type").isNull().alias("n2"),
        F.col("house_type").alias("house_type"),
        F.col("avg_daily_consumption").isNull().alias("n3"),
        F.col("avg_daily_consumption").alias("adc"),
    )
    kept = households.where(F.col("household_id").isNotNull()).groupBy("household_id").agg(
        F.min(key).alias("_k")
    )
    return kept.select(
        "household_id",
        F.col("_k.city").alias("city"),
        F.col("_k.house_type").alias("house_type"),
        parse_plain_number(F.col("_k.adc")).alias("avg_daily_consumption"),
    )


HOUSEHOLD_ATTRS = ("city", "house_type", "avg_daily_consumption")


def meter_household_attrs(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per meter, a map household_id -> household attributes for every household it reported under.

    Built from the distinct (meter, household) pairs, which are combined
    map-side, so a bulk account with many meters costs one row per meter,
    not one per reading.
    """
    pairs = readings.select("meter_id", "household_id").distinct()
    attrs = pairs.join(dimension, "household_id", "left")
    return attrs.groupBy("meter_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct("household_id", F.struct(*HOUSEHOLD_ATTRS)))
        ).alias("_households")
    )


def enrich_households(readings: DataFrame, dimension: DataFrame, pairs_source: DataFrame | None = None) -> DataFrame:
    """Attach city, house_type and avg_daily_consumption by household_id; every reading once.

    The join runs on ``meter_id`` against a per-meter attribute map, so
    readings that are already partitioned by meter are not shuffled again and
    a hot household never concentrates in one task.  ``pairs_source`` may give
    a cheaper frame holding the same (meter_id, household_id) pairs.
    """
    per_meter = meter_household_attrs(pairs_source if pairs_source is not None else readings, dimension)
    hh = F.try_element_at(F.col("_households"), F.col("household_id"))
    return (
        readings.join(per_meter, "meter_id", "left")
        .withColumns({c: hh[c] for c in HOUSEHOLD_ATTRS})
        .drop("_households")
    )
