"""Learned models on Spark MLlib: fault classifier, next-day load forecast and profile clusters.

Features are built with DataFrame expressions and windows and the models
are fitted with distributed MLlib estimators.  Scoring then uses the fitted
coefficients and centroids as literals in ordinary column expressions, so
it runs inside generated code with no vector UDF and never ships a fitted
model object (or its training summary) to the executors.

Training and scoring both read the features, so these are stored once in the
session's shared checkpoint folder instead of being computed for every pass.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.calendar import is_weekend
from wattline.functions.exact import micro_to_kwh
from wattline.operators.labels import label_events
from wattline.sources.tables import stored

CLASSIFIER_FEATURES = (
    "units_consumed",
    "rolling_avg",
    "ratio_to_rolling",
    "is_zero",
    "zero_run_len",
    "how_z",
    "hour",
    "is_imputed_num",
)


def _holdout(col: str, share: int = 5) -> F.Column:
    """Deterministic split by meter: about one meter in ``share`` is held out."""
    return (F.abs(F.xxhash64(col)) % share) == 0


def reading_features(silver: DataFrame) -> DataFrame:
    """Per-reading features for fault scoring (Silver with ``_micro`` and ``_es``)."""
    meter = Window.partitionBy("meter_id").orderBy("_es")
    run_id = F.count(F.when(F.col("units_consumed") != 0, F.lit(1))).over(
        meter.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    how = Window.partitionBy("meter_id", "hour_of_week")
    f = silver.withColumn("_run", run_id).withColumn(
        "zero_run_len",
        F.when(
            F.col("units_consumed") == 0,
            F.sum(F.when(F.col("units_consumed") == 0, 1).otherwise(0)).over(Window.partitionBy("meter_id", "_run")),
        ).otherwise(F.lit(0)).cast("double"),
    )
    mean = F.avg("units_consumed").over(how)
    std = F.stddev_pop("units_consumed").over(how)
    return f.select(
        "meter_id",
        "timestamp",
        "units_consumed",
        F.coalesce("rolling_avg_7d", F.lit(0.0)).alias("rolling_avg"),
        (F.col("units_consumed") / (F.coalesce("rolling_avg_7d", F.lit(0.0)) + F.lit(0.01))).alias("ratio_to_rolling"),
        (F.col("units_consumed") == 0).cast("double").alias("is_zero"),
        "zero_run_len",
        F.when(std > 0, (F.col("units_consumed") - mean) / std).otherwise(F.lit(0.0)).alias("how_z"),
        F.hour("timestamp").cast("double").alias("hour"),
        F.col("is_imputed").cast("double").alias("is_imputed_num"),
    )


def with_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label`` to readings inside labelled windows: 1 for outage or spike, 0 for checked-normal periods.

    A reading inside both a fault and a normal window takes the fault label.
    The windows come as one list per meter, so the readings stay where they are.
    """
    window = F.struct("start_ts", "_until", (F.col("kind") != "normal").alias("fault"))
    events = label_events(labels).groupBy("meter_id").agg(F.collect_list(window).alias("_events"))

    def inside(fault: bool) -> F.Column:
        return F.exists(
            "_events",
            lambda e: (e["fault"] == fault) & (F.col("timestamp") >= e["start_ts"]) & (F.col("timestamp") <= e["_until"]),
        )

    label = F.when(inside(True), 1.0).when(inside(False), 0.0)
    return features.join(events, "meter_id", "left").withColumn("label", label).drop("_events")


def anomaly_classifier(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every reading's fault likelihood with a logistic model trained on labelled readings.

    Meters are split deterministically; about a fifth are held out from
    training.  Output: meter_id, timestamp, fault_probability, the label
    where one exists, and whether the reading's meter was used for training.
    Without labels of both kinds to train on, the probability is NULL.
    """
    feats = stored(with_labels(reading_features(silver), labels), "fault-features")
    assembler = VectorAssembler(inputCols=list(CLASSIFIER_FEATURES), outputCol="_raw_features")
    train = assembler.transform(feats.where(F.col("label").isNotNull() & ~_holdout("meter_id")))
    if train.select("label").distinct().count() < 2:
        probability = F.lit(None).cast("double")
    else:
        scaler = StandardScaler(inputCol="_raw_features", outputCol="features").fit(train)
        model = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01).fit(
            scaler.transform(train)
        )
        margin = linear_score(CLASSIFIER_FEATURES, model.coefficients.toArray(), model.intercept, scaler.std.toArray())
        probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return feats.select(
        "meter_id",
        "timestamp",
        probability.alias("fault_probability"),
        F.col("label").cast("int").alias("label"),
        (~_holdout("meter_id")).alias("in_training"),
    )


def linear_score(cols, weights, intercept, scales=None) -> F.Column:
    """intercept + sum(w_i * x_i / scale_i) as a column expression (a zero scale drops the feature)."""
    out = F.lit(float(intercept))
    for i, (c, w) in enumerate(zip(cols, weights)):
        scale = 1.0 if scales is None else float(scales[i])
        if scale != 0.0:
            out = out + F.col(c) * F.lit(float(w) / scale)
    return out


def next_day_features(day_totals: DataFrame) -> DataFrame:
    """Per meter-day: the day's total and features known the day before (lags, trailing mean, calendar)."""
    w = Window.partitionBy("meter_id").orderBy("date")
    total = micro_to_kwh("_s", "_r")
    d = day_totals.select("meter_id", "date", total.alias("total_kwh"))
    prev7 = w.rowsBetween(-7, -1)
    return d.select(
        "*",
        F.lag("total_kwh", 1).over(w).alias("lag1"),
        F.lag("total_kwh", 7).over(w).alias("lag7"),
        F.avg("total_kwh").over(prev7).alias("sma7_prev"),
        F.dayofweek("date").cast("double").alias("dow"),
        is_weekend("date").cast("double").alias("weekend"),
        F.lag(F.avg("total_kwh").over(w.rowsBetween(-6, 0)), 1).over(w).alias("sma_forecast"),
    )


def next_day_load_model(day_totals: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Linear next-day forecast from lags, trailing mean and calendar, against the moving average.

    Trained on all but each meter's last ``holdout_days`` days; every day with
    full features is scored, and so is the day after each meter's last one,
    whose actual is NULL.  Output: meter_id, date, actual, predicted,
    sma_forecast and whether the day was held out.  Where the history is too
    short to leave any day for training, predictions are NULL.
    """
    ahead = day_totals.groupBy("meter_id").agg(F.date_add(F.max("date"), 1).alias("date"))
    known = day_totals.select("meter_id", "date", "_s", "_r")
    f = next_day_features(known.unionByName(ahead, allowMissingColumns=True)).where(
        F.col("lag1").isNotNull() & F.col("lag7").isNotNull() & F.col("sma7_prev").isNotNull()
    )
    last = F.max(F.when(F.col("total_kwh").isNotNull(), F.col("date"))).over(Window.partitionBy("meter_id"))
    f = f.withColumn("held_out", F.col("total_kwh").isNull() | (F.col("date") > F.date_sub(last, holdout_days)))
    dow = [F.when(F.col("dow") == k, 1.0).otherwise(0.0).alias(f"dow{k}") for k in range(2, 8)]
    f = stored(f.select("*", *dow), "next-day-features")
    inputs = ["lag1", "lag7", "sma7_prev", "weekend"] + [f"dow{k}" for k in range(2, 8)]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    train = assembler.transform(f.where(~F.col("held_out")))
    if train.isEmpty():
        predicted = F.lit(None).cast("double")
    else:
        model = LinearRegression(labelCol="total_kwh", featuresCol="features", regParam=0.01).fit(train)
        predicted = linear_score(inputs, model.coefficients.toArray(), model.intercept)
    return f.select(
        "meter_id",
        "date",
        F.col("total_kwh").alias("actual"),
        predicted.alias("predicted"),
        "sma_forecast",
        "held_out",
    )


def profile_vectors(hourly: DataFrame) -> DataFrame:
    """Per meter, its normalised weekday and weekend hourly shapes (48 values, each half summing to 1)."""
    kind = F.when(is_weekend("hour_start"), F.lit(1)).otherwise(F.lit(0))
    g = hourly.groupBy("meter_id", kind.alias("_we"), F.hour("hour_start").alias("_h")).agg(
        F.avg("sum_kwh").alias("_m")
    )
    per_meter = g.groupBy("meter_id").agg(
        *[
            F.coalesce(F.max(F.when((F.col("_we") == we) & (F.col("_h") == h), F.col("_m"))), F.lit(0.0)).alias(
                f"_v{we}_{h}"
            )
            for we in (0, 1)
            for h in range(24)
        ]
    )
    halves = []
    for we in (0, 1):
        cols = [F.col(f"_v{we}_{h}") for h in range(24)]
        total = sum(cols[1:], cols[0])
        halves += [F.when(total > 0, c / total).otherwise(F.lit(0.0)) for c in cols]
    return per_meter.select("meter_id", F.array(*halves).alias("shape"))


def nearest_center(array_col: str, centers: list[list[float]]) -> F.Column:
    """Index of the nearest centre (squared Euclidean distance), ties to the lower index."""
    dists = []
    for i, c in enumerate(centers):
        diff = F.zip_with(F.col(array_col), F.array(*[F.lit(float(x)) for x in c]), lambda a, b: (a - b) * (a - b))
        d = F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)
        dists.append(F.struct(d.alias("d"), F.lit(i).alias("i")))
    return F.least(*dists)["i"] if len(dists) > 1 else dists[0]["i"]


def meter_profile_clusters(hourly: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster meters by normalised weekday/weekend load shape with k-means.

    Output: meter_id, cluster, the 48-value shape, and the hour of the
    weekday and weekend peak of that shape.  Without two different shapes all
    meters are in cluster 0.
    """
    shapes = stored(profile_vectors(hourly), "load-shapes")
    if shapes.select("shape").distinct().limit(2).count() < 2:
        out = shapes.withColumn("cluster", F.lit(0))
    else:
        vectors = shapes.withColumn("features", array_to_vector("shape"))
        model = KMeans(k=k, seed=seed, featuresCol="features").fit(vectors)
        out = shapes.withColumn("cluster", nearest_center("shape", [c.tolist() for c in model.clusterCenters()]))
    wd = F.slice("shape", 1, 24)
    we = F.slice("shape", 25, 24)
    return out.select(
        "meter_id",
        F.col("cluster").cast("int").alias("cluster"),
        "shape",
        (F.array_position(wd, F.array_max(wd)) - 1).cast("int").alias("weekday_peak_hour"),
        (F.array_position(we, F.array_max(we)) - 1).cast("int").alias("weekend_peak_hour"),
    )
