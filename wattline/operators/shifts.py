"""Lasting changes in a meter's daily use, a sign of tampering, a failing meter or an empty home."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.exact import wide

#: From so many kWh a day on, a meter's sums of squares are taken as doubles.
EXACT_DAY_KWH = 1e7


def level_shifts(daily: DataFrame, min_days: int = 14) -> DataFrame:
    """The best split of each meter's daily totals into an earlier and a later level.

    It leaves the smallest squared differences from the means of both parts, of at
    least ``min_days`` totals each; ties go to the earliest date.  Meters without a
    split, or whose totals are all equal, have no row.  ``explained`` is the share of
    the squared differences from the overall mean that the split removes.
    """
    meter = Window.partitionBy("meter_id")
    earlier = meter.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    totals = daily.select("meter_id", "date", F.round("total_kwh", 3).alias("_kwh"))
    totals = totals.withColumn("_large", F.max("_kwh").over(meter) >= EXACT_DAY_KWH)
    # Whole watt-hours make equal splits compare as equal.
    totals = totals.withColumn("_wh", F.when(~F.col("_large"), wide(F.round(F.col("_kwh") * 1000))))
    splits = totals.select(
        "meter_id",
        "date",
        "_large",
        F.count("*").over(earlier).alias("days_before"),
        F.count("*").over(meter).alias("_n"),
        *(
            f.alias(name)
            for unit in ("_wh", "_kwh")
            for name, f in (
                (f"{unit}_before", F.sum(unit).over(earlier)),
                (f"{unit}_all", F.sum(unit).over(meter)),
                (f"{unit}_squares", F.sum(F.col(unit) * F.col(unit)).over(meter)),
            )
        ),
    ).withColumn("days_after", F.col("_n") - F.col("days_before"))
    splits = splits.where((F.col("days_before") >= min_days) & (F.col("days_after") >= min_days))

    def removed(unit: str, number) -> tuple[F.Column, F.Column]:
        """n times the squared differences that the split removes, and n times all of them."""
        n, n_before, n_after = (number(F.col(c)) for c in ("_n", "days_before", "days_after"))
        before, every = number(F.col(f"{unit}_before")), number(F.col(f"{unit}_all"))
        apart = n * before - n_before * every
        return apart * apart / (n_before * n_after), n * number(F.col(f"{unit}_squares")) - every * every

    exact, exact_all = removed("_wh", wide)
    rough, rough_all = removed("_kwh", lambda c: c.cast("double"))
    best = Window.partitionBy("meter_id").orderBy(F.desc("_exact"), F.desc("_rough"), "date")
    scored = splits.withColumn("_exact", exact).withColumn("_rough", F.when(F.col("_large"), rough))
    scored = scored.withColumn("_all", F.when(F.col("_large"), rough_all).otherwise(exact_all.cast("double")))
    winners = scored.where("_all > 0").withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
    return winners.select(
        "meter_id",
        F.col("date").alias("shifted_on"),
        "days_before",
        "days_after",
        (F.col("_kwh_before") / F.col("days_before")).alias("before_kwh"),
        ((F.col("_kwh_all") - F.col("_kwh_before")) / F.col("days_after")).alias("after_kwh"),
        (F.coalesce(F.col("_exact").cast("double"), F.col("_rough")) / F.col("_all")).alias("explained"),
    )
