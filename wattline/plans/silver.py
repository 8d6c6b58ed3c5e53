"""Silver: clean, de-duplicated, filled, enriched and flagged readings.

Plan shape: one hash shuffle of the typed readings by ``meter_id``; the
de-duplication, fill, rolling-window, zero-run and hour-of-week windows then
run as sorts inside those partitions.  Household attributes are joined on
``meter_id`` through a small per-meter map, so the readings are not shuffled
a second time and a bulk account holding a large share of the readings
never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.config import DEFAULT, Thresholds
from wattline.operators.clean import (
    clean_readings,
    enrich_households,
    household_dimension,
)
from wattline.operators.detect import detect_anomalies

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.StringType()),
        T.StructField("household_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("house_type", T.StringType()),
        T.StructField("avg_daily_consumption", T.DoubleType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("units_consumed_raw", T.DoubleType()),
        T.StructField("units_consumed", T.DoubleType()),
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("is_imputed", T.BooleanType()),
        T.StructField("rolling_avg_7d", T.DoubleType()),
        T.StructField("is_spike", T.BooleanType()),
        T.StructField("is_zero_extended", T.BooleanType()),
        T.StructField("is_deviation", T.BooleanType()),
        T.StructField("hour_of_week", T.IntegerType()),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)
FLAG_COLUMNS = ("is_spike", "is_zero_extended", "is_deviation")
# Exact helpers carried inside one plan: epoch second, micro-kWh and the rolling window sums.
HELPER_COLUMNS = ("_es", "_micro", "_rest", "readings_in_window", "_win_sum", "_win_rest")


def flagged_readings(raw: DataFrame, params: Thresholds = DEFAULT, partitions: int | None = None) -> DataFrame:
    """Cleaned readings with the three rule flags, still carrying ``_es`` and ``_micro``."""
    return detect_anomalies(clean_readings(raw, params, partitions=partitions), params)


def household_pairs(raw: DataFrame) -> DataFrame:
    """Every (meter_id, household_id) pair delivered, for the per-meter household map.

    A superset of the pairs Silver keeps is harmless (unused map entries), so
    this reads just the two id columns and combines them map-side - no
    timestamp parsing and only a small shuffle.
    """
    ids = raw.select("meter_id", "household_id").where(
        F.col("meter_id").isNotNull() & F.col("household_id").isNotNull()
    )
    return ids.distinct()


def silver_from_raw(
    raw: DataFrame,
    households: DataFrame,
    params: Thresholds = DEFAULT,
    keep_helpers: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Raw readings + household export -> Silver (15 public columns).

    ``keep_helpers`` also returns ``_es`` (epoch second) and ``_micro`` (exact
    micro-kWh) for rollups that run in the same plan.  The rows come in partitions by
    ``meter_id``, as many as ``partitions`` says if it is given.
    """
    flagged = flagged_readings(raw, params, partitions)
    enriched = enrich_households(flagged, household_dimension(households), pairs_source=household_pairs(raw))
    cols = list(SILVER_COLUMNS) + (list(HELPER_COLUMNS) if keep_helpers else [])
    return enriched.select(*cols)


def with_helpers(silver: DataFrame) -> DataFrame:
    """Silver read back from storage, with the helper columns the rollups use."""
    from wattline.functions.calendar import epoch_seconds
    from wattline.functions.exact import rest_of, to_micro

    cols = silver.columns
    out = silver
    if "_es" not in cols:
        out = out.withColumn("_es", epoch_seconds("timestamp"))
    if "_micro" not in cols:
        out = out.withColumn("_micro", to_micro("units_consumed"))
    if "_rest" not in cols:
        out = out.withColumn("_rest", rest_of("units_consumed", "_micro"))
    return out


def public(silver: DataFrame) -> DataFrame:
    return silver.select(*SILVER_COLUMNS)
