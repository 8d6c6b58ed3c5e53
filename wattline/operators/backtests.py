"""How well fills and alert rules work, measured on the readings themselves instead of field labels."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.config import DEFAULT, Thresholds
from wattline.functions.calendar import hour_of_week
from wattline.functions.exact import energy, kwh, wide
from wattline.operators import detect

FACTORS = (0, 0.5, 2, 3, 5, 10)


def imputation_errors(clean: DataFrame) -> DataFrame:
    """Hide every valid reading in turn and estimate it in two ways; errors per method and hour of day.

    ``last_value`` takes the meter's latest earlier valid reading, ``hour_of_week`` the
    mean of its other valid readings at that hour of the week.  Only readings that
    both can estimate are scored.
    """
    usual = Window.partitionBy("meter_id", "_slot")
    valid = clean.where("is_valid").withColumn("_slot", hour_of_week("timestamp"))
    last = F.lag("units_consumed").over(Window.partitionBy("meter_id").orderBy("timestamp"))
    known = valid.withColumn("_last", last).withColumn("_others", F.count("*").over(usual) - 1)
    for total, part in (("_sum", "_micro"), ("_sum_rest", "_rest")):
        known = known.withColumn(total, F.sum(part).over(usual) - F.col(part))
    scored = known.where("_last is not null and _others > 0")
    methods = {"last_value": F.col("_last"), "hour_of_week": kwh("_sum", "_others")}
    by_hour = scored.groupBy(F.hour("timestamp").alias("hour")).agg(
        F.count("*").alias("readings"),
        *energy("_used"),
        *(F.sum(F.abs(estimate - F.col("units_consumed"))).alias(name) for name, estimate in methods.items()),
    )
    errors = F.array(*(F.struct(F.lit(name).alias("method"), F.col(name).alias("error")) for name in methods))
    used = kwh("_used")
    return by_hour.withColumn("_e", F.explode(errors)).select(
        "_e.method",
        "hour",
        "readings",
        (F.col("_e.error") / F.col("readings")).alias("mae_kwh"),
        F.when(used != 0, F.col("_e.error") / used).alias("error_share"),
    )


def rule_sensitivity(clean: DataFrame, factors: Sequence[float] = FACTORS, params: Thresholds = DEFAULT) -> DataFrame:
    """How many readings the spike and deviation rules would flag if they were ``factor`` times as large.

    Every valid reading above 0 is changed alone; the meter's usual value for that hour
    of the week contains the changed reading.  One row per factor and hour of day.
    """
    stats = detect.hour_of_week_stats(detect.rolling_window_stats(clean, params))
    tested = stats.where("is_valid and units_consumed > 0").withColumn("_square_rest", detect.rest_of_square())
    # A factor is a fraction a / b.  All values are taken b times as large, which changes no
    # comparison and keeps them whole.
    parts = [(float(f), *Fraction(str(f)).as_integer_ratio()) for f in factors]
    options = F.array(*(F.struct(*(F.lit(v).alias(n) for v, n in zip(p, ("factor", "a", "b")))) for p in parts))
    changed = tested.withColumn("_f", F.explode(options)).select("*", "_f.*")
    a, b = F.col("a").cast("bigint"), F.col("b").cast("bigint")
    wide_a, wide_b = wide(a), wide(b)
    square = wide("_micro") * wide("_micro")
    changed = changed.withColumns(
        {
            "_how_s": b * (F.col("_how_s") - F.col("_micro")) + a * F.col("_micro"),
            "_how_q": wide_b * wide_b * (F.col("_how_q") - square) + wide_a * wide_a * square,
            "_how_r": b * (F.col("_how_r") - F.col("_rest")) + a * F.col("_rest"),
            "_how_p": b * b * (F.col("_how_p") - F.col("_square_rest")) + a * a * F.col("_square_rest"),
            "_win_sum": b * F.col("_win_sum"),
            "_win_rest": b * F.col("_win_rest"),
            "_micro": a * F.col("_micro"),
            "_rest": a * F.col("_rest"),
            "units_consumed": a * F.col("units_consumed"),
        }
    )
    judged = detect.spike_flags(changed, params).withColumn("is_deviation", detect.deviates(params))
    counts = judged.groupBy("factor", F.hour("timestamp").alias("hour")).agg(
        F.count("*").alias("readings"),
        F.count_if("is_spike").alias("spikes"),
        F.count_if("is_deviation").alias("deviations"),
        F.count_if(F.col("is_spike") | F.col("is_deviation")).alias("caught"),
    )
    return counts.withColumn("recall", F.col("caught") / F.col("readings"))
