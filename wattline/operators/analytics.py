"""Planning and operations analyses over Silver and the Gold rollups.

City, house type and household views are aggregates (map-side combined, so
a bulk account or a large city is pre-aggregated in every task before the
shuffle).  Rankings keep the top rows per group with ``row_number`` filters,
which Spark turns into a partial top-k before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.config import Thresholds
from wattline.functions.calendar import epoch_seconds, hour_start, is_weekend, month_key
from wattline.functions.exact import energy, int_div, kwh, round_micro, round_ratio, wide
from wattline.operators import rollup
from wattline.operators.alerts import alert_rows, with_expectation
from wattline.operators.detect import extended_zero_runs

#: Outages whose readings follow each other within an hour.
HOURLY_OUTAGES = Thresholds(zero_run_max_gap_s=3600)


def with_city(rows: DataFrame, attributes: DataFrame | None = None, cols=("city",)) -> DataFrame:
    """Attach meter attributes by meter_id.

    Without ``attributes`` they come from the rows' own ``_attr`` (hourly or
    daily rollups) through a window over the meter - one pass, no join.
    """
    if attributes is None:
        return rollup.with_meter_attributes(rows, cols)
    return rows.join(attributes.select("meter_id", *cols), "meter_id", "left")


def alert_severity_summary(silver: DataFrame) -> DataFrame:
    """Alerts per (city, date, anomaly_type, severity) with the meters involved."""
    a = with_expectation(alert_rows(silver))
    return a.groupBy(
        "city", F.to_date("timestamp").alias("date"), "anomaly_type", "severity"
    ).agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("meter_id").alias("meters"))


def outage_events_by_city(runs: DataFrame, dimension: DataFrame) -> DataFrame:
    """Outage runs per (city, start date): count, meters, zero readings and the longest run.

    ``runs`` carries ``_first_household``, the household of each run's first
    reading; its city comes from the household dimension.
    """
    r = runs.join(
        dimension.select(F.col("household_id").alias("_first_household"), "city"),
        "_first_household",
        "left",
    )
    return r.groupBy("city", F.to_date("run_start").alias("date")).agg(
        F.count(F.lit(1)).alias("outages"),
        F.countDistinct("meter_id").alias("meters"),
        F.sum("readings").cast("bigint").alias("zero_readings"),
        F.max("readings").cast("bigint").alias("longest"),
    )


def supply_reliability_indices(silver: DataFrame, params: Thresholds = HOURLY_OUTAGES) -> DataFrame:
    """SAIFI, SAIDI and CAIDI per city and month, from runs of zeros without a gap.

    An outage belongs to the city and month of its first reading and lasts as
    many clock hours as hold its readings.
    """
    runs = extended_zero_runs(
        silver, params, F.min_by("city", "_es").alias("city"), F.countDistinct(hour_start("timestamp")).alias("hours")
    )
    outages = runs.groupBy("city", month_key("run_start").alias("month")).agg(
        F.count("*").alias("outages"), F.sum("hours").alias("outage_hours")
    )
    fleet = silver.groupBy("city", month_key("timestamp").alias("month")).agg(F.countDistinct("meter_id").alias("meters"))
    both = fleet.unionByName(outages, allowMissingColumns=True).groupBy("city", "month")  # so that a NULL city is a group too
    counts = both.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("meters", "outages", "outage_hours")))
    return counts.select(
        "*",
        (F.col("outages") / F.col("meters")).alias("saifi"),
        (F.col("outage_hours") / F.col("meters")).alias("saidi_hours"),
        F.try_divide("outage_hours", "outages").alias("caidi_hours"),
    )


def top_anomalous_meters_monthly(silver: DataFrame, top: int = 10) -> DataFrame:
    """Per month, the meters with the most alerts (ties by meter_id), ranks 1..top."""
    a = with_expectation(alert_rows(silver))
    per_meter = a.groupBy(month_key("timestamp").alias("month"), "meter_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count(F.when(F.col("severity") == "HIGH", F.lit(1))).alias("high_alerts"),
    )
    w = Window.partitionBy("month").orderBy(F.col("alerts").desc(), F.col("meter_id").asc())
    return (
        per_meter.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("month", F.col("rank").cast("int"), "meter_id", "alerts", "high_alerts")
    )


def city_daily_load(silver: DataFrame) -> DataFrame:
    """Per (city, date): total kWh, reporting meters, readings and imputed kWh."""
    g = silver.groupBy("city", F.to_date("timestamp").alias("date")).agg(
        *energy("_total"),
        F.countDistinct("meter_id").alias("meters"),
        F.count(F.lit(1)).alias("readings"),
        *energy("_imputed", where=F.col("is_imputed")),
    )
    return g.select(
        "city",
        "date",
        kwh("_total").alias("total_kwh"),
        "meters",
        "readings",
        F.coalesce(kwh("_imputed"), F.lit(0.0)).alias("imputed_kwh"),
    )


def house_type_hourly_profile(hourly: DataFrame, attributes: DataFrame | None = None) -> DataFrame:
    """Mean hourly load per (house_type, weekday/weekend, hour of day)."""
    h = with_city(hourly, attributes, ("house_type",))
    g = h.groupBy(
        "house_type",
        F.when(is_weekend("hour_start"), F.lit("weekend")).otherwise(F.lit("weekday")).alias("day_kind"),
        F.hour("hour_start").alias("hour"),
    ).agg(
        *energy("_total", "_s", "_r"),
        F.count(F.lit(1)).alias("meter_hours"),
        F.countDistinct("meter_id").alias("meters"),
    )
    return g.select(
        "house_type", "day_kind", "hour", kwh("_total", "meter_hours").alias("mean_kwh"), "meter_hours", "meters"
    )


def household_declared_vs_actual(daily: DataFrame, dimension: DataFrame) -> DataFrame:
    """Measured daily use per household (all meters) against its declared daily use."""
    g = daily.groupBy("household_id").agg(
        F.countDistinct("date").alias("days"), *energy("_total", "_s", "_r")
    )
    out = g.join(dimension.select("household_id", "avg_daily_consumption"), "household_id", "left")
    actual = kwh("_total", "days")
    declared = F.col("avg_daily_consumption")
    return out.select(
        "household_id",
        "days",
        actual.alias("actual_daily_kwh"),
        declared.alias("declared_daily_kwh"),
        F.when(declared != 0, actual / declared).alias("ratio"),
    )


def top_households_monthly(monthly: DataFrame, dimension: DataFrame, top: int = 5) -> DataFrame:
    """The largest consuming households per (city, month), ranks 1..top."""
    m = monthly.join(dimension.select("household_id", "city"), "household_id", "left")
    w = Window.partitionBy("city", "month").orderBy(F.col("total_kwh_monthly").desc(), F.col("household_id").asc())
    return (
        m.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("city", "month", F.col("rank").cast("int"), "household_id", "total_kwh_monthly")
    )


def sliding_peak_load(silver: DataFrame, width_hours: int = 3) -> DataFrame:
    """Each city's heaviest ``width_hours`` window per day, windows starting every whole hour.

    Readings are first summed per (city, hour) - a small, map-side combined
    table - and each hour then contributes to the windows starting at it and
    the ``width_hours - 1`` hours before.
    """
    per_hour = silver.groupBy("city", hour_start("timestamp").alias("_h")).agg(*energy("_hour"))
    starts = per_hour.select(
        "city",
        "_hour",
        "_hour_rest",
        F.explode(F.sequence(F.lit(0), F.lit(width_hours - 1))).alias("_back"),
        "_h",
    ).select("city", "_hour", "_hour_rest", F.timestamp_add("HOUR", -F.col("_back"), F.col("_h")).alias("_start"))
    windows = starts.groupBy("city", "_start").agg(*energy("_load", "_hour", "_hour_rest"))
    best = windows.groupBy("city", F.to_date("_start").alias("date")).agg(
        F.max(F.struct(kwh("_load").alias("kwh"), (-epoch_seconds("_start")).alias("_neg"), F.col("_start"))).alias("_b")
    )
    return best.select(
        "city", "date", F.col("_b._start").alias("peak_window_start"), F.col("_b.kwh").alias("peak_kwh")
    )


def city_house_type_cube(silver: DataFrame) -> DataFrame:
    """Monthly energy by city and house type, with city, house type and overall subtotals.

    Readings are first reduced to one row per (city, house_type, month,
    meter, household) - a map-side combined aggregate - so the grouping-set
    expansion and the distinct counts work on that small table, not on the
    readings.
    """
    base = silver.groupBy(
        "city", "house_type", month_key("timestamp").alias("month"), "meter_id", "household_id"
    ).agg(*energy("_own"), F.count(F.lit(1)).alias("_n0"))
    g = base.groupingSets(
        [["city", "house_type", "month"], ["city", "month"], ["house_type", "month"], ["month"]],
        "city",
        "house_type",
        "month",
    ).agg(
        (F.grouping("city") * 2 + F.grouping("house_type")).alias("_gid"),
        *energy("_total", "_own", "_own_rest"),
        F.countDistinct("meter_id").alias("meters"),
        F.countDistinct("household_id").alias("households"),
        F.sum("_n0").alias("readings"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("city_type"))
        .when(F.col("_gid") == 1, F.lit("city"))
        .when(F.col("_gid") == 2, F.lit("type"))
        .otherwise(F.lit("all"))
    )
    return g.select(
        level.alias("level"),
        "city",
        "house_type",
        "month",
        kwh("_total").alias("total_kwh"),
        "meters",
        "households",
        "readings",
    )


def daily_load_shape_matrix(clean: DataFrame) -> DataFrame:
    """Per meter-day, a 24-element array of hourly kWh (NULL for hours without readings)."""
    hour = F.hour("timestamp")
    g = clean.groupBy("meter_id", F.to_date("timestamp").alias("date")).agg(
        *[part for h in range(24) for part in energy(f"_h{h}", where=hour == h)],
        *energy("_total"),
    )
    arr = F.array(*[kwh(f"_h{h}") for h in range(24)])
    return g.select(
        "meter_id",
        "date",
        arr.alias("hourly_kwh"),
        kwh("_total").alias("total_kwh"),
        F.size(F.filter(arr, lambda x: x.isNotNull())).cast("int").alias("hours_present"),
    )


def approx_distinct_meters_daily(silver: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct meters per (city, date), with the exact reading count.

    The default relative standard deviation (0.5 %) puts a 5 % error ten
    standard deviations away, so every row of a very large result stays within
    it; each sketch is a mergeable, fixed-size (about 40 KB) aggregation buffer.
    """
    return silver.groupBy("city", F.to_date("timestamp").alias("date")).agg(
        F.approx_count_distinct("meter_id", rsd).cast("double").alias("meters_estimate"),
        F.count(F.lit(1)).alias("readings"),
    )


def approx_load_quantiles(hourly: DataFrame, attributes: DataFrame | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of meter-hour load per (city, month), from mergeable sketches."""
    h = with_city(hourly, attributes)
    g = h.groupBy("city", month_key("hour_start").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.percentile_approx("sum_kwh", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "city", "month", "hours", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def city_hour_load(hourly: DataFrame, attributes: DataFrame | None = None) -> DataFrame:
    """City load per clock hour: the sum of its meters' hourly totals."""
    h = with_city(hourly, attributes)
    loads = h.groupBy("city", "hour_start").agg(
        *energy("_load", "_s", "_r"), F.countDistinct("meter_id").alias("meters")
    )
    return loads.select("city", "hour_start", kwh("_load").alias("load_kwh"), "meters")


def peak_demand_city_hour(hourly: DataFrame, attributes: DataFrame | None = None) -> DataFrame:
    """Per (city, date), the clock hour of greatest total demand (ties to the earliest)."""
    loads = city_hour_load(hourly, attributes)
    best = loads.groupBy("city", F.to_date("hour_start").alias("date")).agg(
        F.max(F.struct("load_kwh", (-epoch_seconds("hour_start")).alias("_neg"), "hour_start", "meters")).alias("_b")
    )
    return best.select(
        "city",
        "date",
        F.col("_b.hour_start").alias("peak_hour_start"),
        F.col("_b.load_kwh").alias("peak_kwh"),
        F.col("_b.meters").alias("meters"),
    )


def load_duration_curve(hourly: DataFrame, attributes: DataFrame | None = None) -> DataFrame:
    """Every city hour ranked by load, highest first, with its exceedance share.

    The ranking window holds one row per city hour, which grows with the
    calendar span, not with the number of meters.
    """
    loads = city_hour_load(hourly, attributes)
    w = Window.partitionBy("city").orderBy(F.col("load_kwh").desc(), F.col("hour_start").asc())
    n = F.count(F.lit(1)).over(Window.partitionBy("city"))
    return loads.select(
        "city",
        "hour_start",
        F.row_number().over(w).cast("bigint").alias("rank"),
        "load_kwh",
        n.alias("_n"),
    ).select("city", "hour_start", "rank", "load_kwh", (F.col("rank") / F.col("_n")).alias("exceedance"))


def weekday_weekend_ratio(day_totals: DataFrame) -> DataFrame:
    """Per meter, the mean daily total on weekend days against weekdays."""
    wk = is_weekend("date")
    g = day_totals.groupBy("meter_id").agg(
        F.count(F.when(~wk, F.lit(1))).alias("weekday_days"),
        F.count(F.when(wk, F.lit(1))).alias("weekend_days"),
        *energy("_wd", "_s", "_r", ~wk),
        *energy("_we", "_s", "_r", wk),
    )
    wd = F.when(F.col("weekday_days") > 0, kwh("_wd", "weekday_days"))
    we = F.when(F.col("weekend_days") > 0, kwh("_we", "weekend_days"))
    return g.select(
        "meter_id",
        "weekday_days",
        "weekend_days",
        wd.alias("weekday_mean"),
        we.alias("weekend_mean"),
        F.when(wd != 0, we / wd).alias("ratio"),
    )


def typical_day_profile_median(clean: DataFrame) -> DataFrame:
    """Per meter and hour of day: count, exact median, and the values at ranks ceil(0.1 n) and ceil(0.9 n).

    Ranks come from a window over (meter_id, hour), a refinement of the meter
    partitioning; percentiles are picked with exact integer rank arithmetic.
    """
    grp = Window.partitionBy("meter_id", "_hour")
    ranked = clean.select("meter_id", F.hour("timestamp").alias("_hour"), "units_consumed", "_micro", "_rest").select(
        "*",
        F.row_number().over(grp.orderBy("units_consumed")).alias("_r"),
        F.count(F.lit(1)).over(grp).alias("_n"),
    )
    n = F.col("_n")
    lo = int_div(n + 1, F.lit(2))
    hi = int_div(n + 2, F.lit(2))
    g = ranked.groupBy("meter_id", "_hour").agg(
        F.first("_n").alias("n"),
        *energy("_mid", where=(F.col("_r") == lo) | (F.col("_r") == hi)),
        F.count(F.when((F.col("_r") == lo) | (F.col("_r") == hi), F.lit(1))).alias("_mid_n"),
        F.max(F.when(F.col("_r") == int_div(n + 9, F.lit(10)), F.col("units_consumed"))).alias("p10_kwh"),
        F.max(F.when(F.col("_r") == int_div(n * 9 + 9, F.lit(10)), F.col("units_consumed"))).alias("p90_kwh"),
    )
    return g.select(
        "meter_id",
        F.col("_hour").cast("int").alias("hour"),
        "n",
        kwh("_mid", "_mid_n").alias("median_kwh"),
        "p10_kwh",
        "p90_kwh",
    )


def household_hourly_load(silver: DataFrame) -> DataFrame:
    """Per household and clock hour across all its meters: kWh, meters, readings and anomalous readings."""
    any_flag = F.col("is_spike") | F.col("is_zero_extended") | F.col("is_deviation")
    g = silver.groupBy("household_id", hour_start("timestamp").alias("hour_start")).agg(
        *energy("_total"),
        F.countDistinct("meter_id").alias("meters"),
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(any_flag, F.lit(1))).alias("anomalies"),
    )
    return g.select("household_id", "hour_start", kwh("_total").alias("kwh"), "meters", "readings", "anomalies")


def month_over_month_change(monthly: DataFrame) -> DataFrame:
    """Each household-month against the same household's previous calendar month."""
    w = Window.partitionBy("household_id").orderBy("month")
    prev_month = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), -1), "yyyy-MM")
    m = monthly.select(
        "household_id",
        "month",
        "total_kwh_monthly",
        "_s",
        "_r",
        *(F.lag(c).over(w).alias(f"_p{c}") for c in ("month", "total_kwh_monthly", "_s", "_r")),
    )
    follows = F.col("_pmonth") == prev_month
    prev_s, before = F.when(follows, F.col("_p_s")), F.when(follows, F.col("_ptotal_kwh_monthly"))
    exact = round_ratio((wide("_s") - wide(prev_s)) * 100, prev_s, 2)
    rough = F.when(before > 0, F.round((F.col("total_kwh_monthly") - before) / before * 100, 2))
    return m.select(
        "household_id",
        "month",
        "total_kwh_monthly",
        before.alias("prev_kwh"),
        F.when((F.col("_r") == 0) & (F.col("_p_r") == 0), exact).otherwise(rough).alias("change_pct"),
    )


def neighbour_comparison(monthly: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each household-month against the homes of the same city and house type: their number, median and the share below.

    A group of peers may hold most households, so it is never sorted as a whole:
    equal values are counted first, and their ranks come from totals per whole
    kWh plus the order within one kWh.  Without city or house type there are no peers.
    """
    own = monthly.select("household_id", "month", round_micro(F.col("_s"), 1, 3, "_r").alias("kwh"))
    homes = own.join(dimension.select("household_id", "city", "house_type"), "household_id", "left")
    group = ["city", "house_type", "month"]
    values = homes.where("city is not null and house_type is not null").groupBy(*group, "kwh").agg(F.count("*").alias("n"))
    values = values.withColumn("whole", F.floor("kwh"))
    before = lambda by, order: Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    totals = values.groupBy(*group, "whole").agg(F.sum("n").alias("n"))
    totals = totals.select(
        *group,
        "whole",
        F.coalesce(F.sum("n").over(before(group, "whole")), F.lit(0)).alias("lower"),
        F.sum("n").over(Window.partitionBy(*group)).alias("peers"),
    )
    within = F.coalesce(F.sum("n").over(before([*group, "whole"], "kwh")), F.lit(0))
    ranked = values.withColumn("within", within).join(totals, [*group, "whole"])
    ranked = ranked.withColumn("below", F.col("lower") + F.col("within"))

    def at(rank: F.Column) -> F.Column:
        return F.max(F.when((F.col("below") < rank) & (rank <= F.col("below") + F.col("n")), F.col("kwh")))

    middle = [int_div(F.col("peers") + k, F.lit(2)) for k in (1, 2)]
    medians = ranked.groupBy(*group).agg(((at(middle[0]) + at(middle[1])) / 2).alias("median_kwh"))
    placed = ranked.select(*group, "kwh", "peers", (F.col("below") / F.col("peers")).alias("share_below"))
    return homes.join(placed, [*group, "kwh"], "left").join(medians, group, "left").select(
        "household_id", "month", "kwh", F.coalesce("peers", F.lit(0)).alias("peers"), "median_kwh", "share_below"
    )
