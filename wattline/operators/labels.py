"""Evaluation against field labels: detection recall, spike-factor tuning and severity calibration.

Labels join readings or alerts on ``meter_id`` with a time-range condition;
the equi-key keeps every comparison inside one meter, whose labels and
alerts are few, so no pair explosion can occur.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.operators.detect import above_mean

# What the spike rule reads of a reading.
SCORED = ("units_consumed", "_micro", "_rest", "readings_in_window", "_win_sum", "_win_rest")
# Label kinds and the alert type each is matched against.
KIND_TO_ALERT = (("outage", "ZERO_EXTENDED"), ("spike", "SPIKE"))


def label_events(labels: DataFrame) -> DataFrame:
    """Distinct labelled events; an open event (no end) covers its start only."""
    return labels.select(
        "meter_id",
        "start_ts",
        "end_ts",
        "kind",
    ).distinct().withColumn("_until", F.coalesce("end_ts", "start_ts"))


def _kinds(spark) -> DataFrame:
    return spark.createDataFrame(list(KIND_TO_ALERT), "kind string, anomaly_type string")


def _inside(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alert rows lying inside event windows of the same meter (one row per pair)."""
    e = events.alias("e")
    a = alerts.alias("a")
    return e.join(
        a,
        (F.col("e.meter_id") == F.col("a.meter_id"))
        & (F.col("a.timestamp") >= F.col("e.start_ts"))
        & (F.col("a.timestamp") <= F.col("e._until")),
        "inner",
    )


def detection_recall(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Per label kind (outage, spike): events, detected events, recall and false alarms in normal periods."""
    spark = alerts.sparkSession
    kinds = _kinds(spark)
    events = label_events(labels)
    faults = events.join(kinds, "kind")
    a = alerts.select("meter_id", "timestamp", "anomaly_type")
    hits = (
        _inside(faults, a)
        .where(F.col("a.anomaly_type") == F.col("e.anomaly_type"))
        .select("e.meter_id", "e.start_ts", "e.end_ts", "e.kind")
        .distinct()
    )
    per_kind = faults.groupBy("kind").agg(F.count(F.lit(1)).alias("events"))
    detected = hits.groupBy("kind").agg(F.count(F.lit(1)).alias("detected"))
    normal = events.where(F.col("kind") == "normal")
    false_alarms = (
        _inside(normal, a)
        .select("a.meter_id", "a.timestamp", "a.anomaly_type")
        .distinct()
        .join(kinds, "anomaly_type")
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("false_alarms"))
    )
    out = kinds.select("kind").join(per_kind, "kind", "left").join(detected, "kind", "left").join(
        false_alarms, "kind", "left"
    )
    ev = F.coalesce("events", F.lit(0))
    det = F.coalesce("detected", F.lit(0))
    return out.select(
        "kind",
        ev.cast("bigint").alias("events"),
        det.cast("bigint").alias("detected"),
        F.when(ev > 0, det / ev).alias("recall"),
        F.coalesce("false_alarms", F.lit(0)).cast("bigint").alias("false_alarms"),
    )


def spike_factor_tuning(
    rolling: DataFrame,
    labels: DataFrame,
    factors: tuple[float, ...] = tuple(2.0 + 0.5 * i for i in range(9)),
) -> DataFrame:
    """Grid search of the spike factor on F1 against labelled spikes and checked-normal periods.

    ``rolling`` holds readings with the columns ``SCORED``.  Only labelled readings are scored; each is tried against
    every candidate factor by exploding a short constant array.
    """
    events = label_events(labels)
    r = rolling.select("meter_id", "timestamp", *SCORED)
    spikes = events.where(F.col("kind") == "spike").select(
        "meter_id", F.col("start_ts").alias("timestamp")
    ).distinct()
    positives = r.join(spikes, ["meter_id", "timestamp"], "left_semi").withColumn("_pos", F.lit(True))
    normal = events.where(F.col("kind") == "normal")
    negatives = (
        _inside(normal, r)
        .select("a.meter_id", "a.timestamp", *(f"a.{c}" for c in SCORED))
        .distinct()
        .withColumn("_pos", F.lit(False))
    )
    scored = positives.unionByName(negatives).withColumn(
        "factor", F.explode(F.array(*[F.lit(Decimal(repr(f))) for f in factors]))
    )
    flag = F.coalesce(
        (F.col("readings_in_window") >= 1) & above_mean(F.col("factor")),
        F.lit(False),
    )
    g = scored.groupBy("factor").agg(
        F.count(F.when(F.col("_pos") & flag, F.lit(1))).alias("tp"),
        F.count(F.when(~F.col("_pos") & flag, F.lit(1))).alias("fp"),
        F.count(F.when(F.col("_pos") & ~flag, F.lit(1))).alias("fn"),
    )
    grid = (
        scored.sparkSession.createDataFrame([(Decimal(repr(f)),) for f in factors], "factor decimal(3,1)")
        .join(g, "factor", "left")
        .select(
            F.col("factor").cast("double").alias("factor"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn")],
        )
    )
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    grid = grid.withColumn("f1", F.when(denom > 0, 2 * F.col("tp") / denom))
    # The grid has one row per candidate factor, so ranking it in one partition is trivial.
    best = Window.orderBy(F.col("f1").desc_nulls_last(), F.col("factor").asc())
    return grid.withColumn(
        "is_best", (F.row_number().over(best) == 1) & F.col("f1").isNotNull()
    ).select("factor", "tp", "fp", "fn", "f1", "is_best")


def severity_band_calibration(
    alerts: DataFrame,
    labels: DataFrame,
    thresholds: tuple[int, ...] = tuple(range(25, 1001, 25)),
    high_precision: float = 0.9,
    medium_precision: float = 0.5,
) -> DataFrame:
    """Calibrate the HIGH and MEDIUM bands on |deviation_pct| against confirmed faults.

    An alert is a confirmed fault when it lies in a labelled outage or spike
    window of its own type, and a false alarm when it lies in a
    checked-normal window.  For every candidate threshold the table gives the
    confirmed and false alerts at or above it, the precision and the share
    of confirmed alerts kept.  The suggested MEDIUM band begins at the
    smallest threshold whose precision reaches ``medium_precision``; HIGH at
    the smallest one above it whose precision reaches ``high_precision``.
    """
    spark = alerts.sparkSession
    kinds = _kinds(spark)
    events = label_events(labels)
    a = alerts.select("meter_id", "timestamp", "anomaly_type", F.abs("deviation_pct").alias("_pct"))
    confirmed = (
        _inside(events.join(kinds, "kind"), a)
        .where(F.col("a.anomaly_type") == F.col("e.anomaly_type"))
        .select("a.meter_id", "a.timestamp", "a.anomaly_type", "a._pct")
        .distinct()
        .withColumn("_fault", F.lit(True))
    )
    false_alarms = (
        _inside(events.where(F.col("kind") == "normal"), a)
        .select("a.meter_id", "a.timestamp", "a.anomaly_type", "a._pct")
        .distinct()
        .withColumn("_fault", F.lit(False))
    )
    labelled = confirmed.unionByName(false_alarms).where(F.col("_pct").isNotNull())
    grid = labelled.withColumn("threshold", F.explode(F.array(*[F.lit(t) for t in thresholds])))
    above = F.col("_pct") >= F.col("threshold")
    g = grid.groupBy("threshold").agg(
        F.count(F.when(above & F.col("_fault"), F.lit(1))).alias("confirmed_at_or_above"),
        F.count(F.when(above & ~F.col("_fault"), F.lit(1))).alias("false_at_or_above"),
        F.count(F.when(F.col("_fault"), F.lit(1))).alias("_confirmed_total"),
    )
    kept = F.col("confirmed_at_or_above") + F.col("false_at_or_above")
    out = spark.createDataFrame([(t,) for t in thresholds], "threshold int").join(g, "threshold", "left").select(
        F.col("threshold").cast("double").alias("threshold"),
        F.coalesce("confirmed_at_or_above", F.lit(0)).alias("confirmed_at_or_above"),
        F.coalesce("false_at_or_above", F.lit(0)).alias("false_at_or_above"),
        F.coalesce("_confirmed_total", F.lit(0)).alias("_confirmed_total"),
    )
    out = out.withColumn("precision", F.when(kept > 0, F.col("confirmed_at_or_above") / kept)).withColumn(
        "recall",
        F.when(F.col("_confirmed_total") > 0, F.col("confirmed_at_or_above") / F.col("_confirmed_total")),
    )
    # One row per candidate threshold: a tiny table, ranked in one partition.
    first = Window.orderBy("threshold")

    def count_before(flag: F.Column) -> F.Column:
        earlier = F.sum(flag.cast("int")).over(first.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(earlier, F.lit(0))

    def reaches(p: float) -> F.Column:
        return F.coalesce(F.col("precision") >= p, F.lit(False))

    medium = reaches(medium_precision) & (count_before(reaches(medium_precision)) == 0)
    out = out.withColumn("is_medium_band", medium)
    out = out.withColumn("_may_be_high", reaches(high_precision) & (count_before(F.col("is_medium_band")) > 0))
    high = F.col("_may_be_high") & (count_before(F.col("_may_be_high")) == 0)
    return out.select(
        "threshold",
        "confirmed_at_or_above",
        "false_at_or_above",
        "precision",
        "recall",
        high.alias("is_high_band"),
        "is_medium_band",
    )
