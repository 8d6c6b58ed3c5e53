"""Every job of the library as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as Parquet
(``meter_readings``, ``household_info``, ``landing_csv_lines``,
``anomaly_labels``).  Each function returns a DataFrame; jobs that write
tables (Bronze, Silver, Gold, reports, quarantine) write them under a fresh
workspace in the session's shared checkpoint folder and return what they
wrote, read back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.config import DEFAULT
from wattline.operators import alerts as alerts_ops
from wattline.operators import analytics, clean, detect, quality, rollup
from wattline.plans import silver as silver_plan
from wattline.sources import tables

# ----------------------------------------------------------------- inputs


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.READINGS)


def _households(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.HOUSEHOLDS)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_readings(_raw(spark, tables_dir), DEFAULT)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with exact helpers, computed lazily in the caller's plan."""
    return silver_plan.silver_from_raw(
        _raw(spark, tables_dir), _households(spark, tables_dir), DEFAULT, keep_helpers=True
    )


# ----------------------------------------------------------------- cleaning


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings; rows without meter, household or valid time are dropped."""
    return clean.parse_readings(_raw(spark, tables_dir)).select(*clean.PARSED_COLUMNS)


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per meter and time, the latest delivered copy."""
    return clean.dedup_latest(clean.parse_readings(_raw(spark, tables_dir))).select(
        *clean.PARSED_COLUMNS
    )


def validity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated readings marked valid or invalid."""
    d = clean.dedup_latest(clean.parse_readings(_raw(spark, tables_dir)))
    return clean.validity_flags(d).select("meter_id", "timestamp", "units_consumed_raw", "is_valid")


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid readings replaced by the meter's last valid value."""
    return _clean(spark, tables_dir).select(*clean.FORWARD_FILL_COLUMNS)


def household_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per household."""
    return clean.household_dimension(_households(spark, tables_dir))


def enrich_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned readings with household attributes, each reading once."""
    raw = _raw(spark, tables_dir)
    filled = clean.clean_readings(raw, DEFAULT)
    out = clean.enrich_households(
        filled,
        clean.household_dimension(_households(spark, tables_dir)),
        pairs_source=silver_plan.household_pairs(raw),
    )
    return out.select(
        "meter_id",
        "household_id",
        "timestamp",
        "units_consumed",
        "city",
        "house_type",
        "avg_daily_consumption",
    )


# ----------------------------------------------------------------- detection


def rolling_mean_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day mean per reading, excluding the reading itself."""
    r = detect.rolling_window_stats(_clean(spark, tables_dir), DEFAULT)
    return r.select("meter_id", "timestamp", "units_consumed", "readings_in_window", "rolling_avg_7d")


def spike_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far above their trailing seven-day mean."""
    r = detect.spike_flags(detect.rolling_window_stats(_clean(spark, tables_dir), DEFAULT), DEFAULT)
    return r.select("meter_id", "timestamp", "units_consumed", "rolling_avg_7d", "is_spike")


def extended_zero_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive zero readings."""
    runs = detect.extended_zero_runs(_clean(spark, tables_dir), DEFAULT)
    return runs.select("meter_id", "run_start", "run_end", "readings", "invalid_readings")


def hour_of_week_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's count, mean and population std for every hour of the week."""
    return detect.hour_of_week_baseline(_clean(spark, tables_dir))


def deviation_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside two standard deviations of their hour-of-week profile."""
    d = detect.deviation_flags(_clean(spark, tables_dir), DEFAULT)
    return d.select("meter_id", "timestamp", "hour_of_week", "units_consumed", "is_deviation")


def silver_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver computed in one lazy plan, without writing it."""
    return silver_plan.public(_silver(spark, tables_dir))


# ----------------------------------------------------------------- gold


def hourly_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and clock hour: mean, min, max and total kWh."""
    return rollup.hourly_consumption(_silver(spark, tables_dir))


def daily_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, day and household: total, mean, anomaly count and peak hour."""
    return rollup.daily_consumption(_silver(spark, tables_dir))


def daily_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and day: the largest reading, when it happened, and the day's total."""
    return rollup.daily_peak_hour(_clean(spark, tables_dir)).drop("_s", "_r")


def monthly_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per household and month: totals, anomalies and anomaly rate."""
    daily = rollup.daily_rollup(_silver(spark, tables_dir))
    return rollup.monthly_consumption(daily, DEFAULT).select(*rollup.MONTHLY_COLUMNS)


def meter_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's household, city and house type from its latest reading."""
    return rollup.meter_attributes(_silver(spark, tables_dir))


def consumption_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily dashboard rows with city, house type and the 7-row moving average."""
    return rollup.consumption_trends(rollup.daily_rollup(_silver(spark, tables_dir)), None, DEFAULT)


def anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rows with expected value, percentage deviation and severity, in time order."""
    return alerts_ops.anomaly_alerts(_silver(spark, tables_dir), DEFAULT)



# ----------------------------------------------------------------- audits


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.parse_readings(_raw(spark, tables_dir))


def _deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.dedup_latest(_parsed(spark, tables_dir))


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cannot become readings, each with its reason (not written)."""
    return clean.rejected_rows(_raw(spark, tables_dir))


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered more than once and whether their copies disagree."""
    return quality.duplicate_conflicts(_parsed(spark, tables_dir))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of rejected, duplicate, invalid, imputed and flagged counts."""
    return quality.quality_summary(_raw(spark, tables_dir), _silver(spark, tables_dir))


def unmatched_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households sending readings with no row in the household export."""
    return quality.unmatched_households(_silver(spark, tables_dir), _households(spark, tables_dir))


def meter_household_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters that moved between households, and when."""
    return quality.meter_household_changes(_deduped(spark, tables_dir))


def meter_health_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-meter data quality and anomaly counts over the whole span."""
    return quality.meter_health_scorecard(_parsed(spark, tables_dir), _silver(spark, tables_dir))


def ingestion_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, rejects, repeats, meters, time range and lag."""
    return quality.ingestion_file_audit(_raw(spark, tables_dir))


def arrival_lag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late readings arrive, per meter and day."""
    return quality.arrival_lag_summary(_parsed(spark, tables_dir))


def meter_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every interruption of more than an hour in a meter's series."""
    return quality.meter_gap_report(_deduped(spark, tables_dir))


def meter_completeness_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of expected clock hours with a reading, per meter and month."""
    return quality.meter_completeness_monthly(_deduped(spark, tables_dir))


def household_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households whose export rows disagree."""
    h = _households(spark, tables_dir)
    return quality.household_conflicts(h, clean.household_dimension(h))


# ----------------------------------------------------------------- analyses


def alert_severity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per city, day, type and severity."""
    return analytics.alert_severity_summary(_silver(spark, tables_dir))


def outage_events_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outage runs and their lengths per city and day."""
    runs_df = detect.extended_zero_runs(_clean(spark, tables_dir), DEFAULT)
    return analytics.outage_events_by_city(runs_df, clean.household_dimension(_households(spark, tables_dir)))


def supply_reliability_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages per meter, outage hours per meter and hours per outage, by city and month."""
    return analytics.supply_reliability_indices(_silver(spark, tables_dir))


def top_anomalous_meters_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten meters with the most alerts in each month."""
    return analytics.top_anomalous_meters_monthly(_silver(spark, tables_dir))


def city_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy, meters, readings and imputed energy per city and day."""
    return analytics.city_daily_load(_silver(spark, tables_dir))


def house_type_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hourly load per house type, weekdays and weekends apart."""
    return analytics.house_type_hourly_profile(rollup.hourly_rollup(_silver(spark, tables_dir)))


def household_declared_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured daily use per household against its declared daily use."""
    daily = rollup.daily_rollup(_silver(spark, tables_dir))
    return analytics.household_declared_vs_actual(daily, clean.household_dimension(_households(spark, tables_dir)))


def top_households_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest consuming households per city and month."""
    monthly = rollup.monthly_consumption(rollup.daily_rollup(_silver(spark, tables_dir)), DEFAULT)
    return analytics.top_households_monthly(monthly, clean.household_dimension(_households(spark, tables_dir)))


def neighbour_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each household's monthly use against that of similar homes in its city."""
    monthly = rollup.monthly_consumption(rollup.daily_rollup(_silver(spark, tables_dir)), DEFAULT)
    return analytics.neighbour_comparison(monthly, clean.household_dimension(_households(spark, tables_dir)))


def sliding_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's heaviest three-hour window per day."""
    return analytics.sliding_peak_load(_silver(spark, tables_dir))


def city_house_type_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly energy by city and house type with all subtotals."""
    return analytics.city_house_type_cube(_silver(spark, tables_dir))


def daily_load_shape_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter-day's 24-hour load shape as an array."""
    return analytics.daily_load_shape_matrix(_clean(spark, tables_dir))


def approx_distinct_meters_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct meters per city and day."""
    return analytics.approx_distinct_meters_daily(_silver(spark, tables_dir))


def approx_load_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 meter-hour load per city and month."""
    return analytics.approx_load_quantiles(rollup.hourly_rollup(_silver(spark, tables_dir)))


def peak_demand_city_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour of greatest demand per city and day."""
    return analytics.peak_demand_city_hour(rollup.hourly_rollup(_silver(spark, tables_dir)))


def load_duration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every city hour ranked by load."""
    return analytics.load_duration_curve(rollup.hourly_rollup(_silver(spark, tables_dir)))


def weekday_weekend_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical weekend day against typical weekday, per meter."""
    return analytics.weekday_weekend_ratio(rollup.daily_peak_hour(_clean(spark, tables_dir)))


def typical_day_profile_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, p10 and p90 reading per meter and hour of day."""
    return analytics.typical_day_profile_median(_clean(spark, tables_dir))


def household_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load per household and clock hour across all its meters."""
    return analytics.household_hourly_load(_silver(spark, tables_dir))


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each household-month against the previous calendar month."""
    monthly = rollup.monthly_consumption(rollup.daily_rollup(_silver(spark, tables_dir)), DEFAULT)
    return analytics.month_over_month_change(monthly)


# ----------------------------------------------------------------- landing, layers and whole jobs


def _layout(spark: SparkSession, label: str):
    from wattline.plans.jobs import Layout

    return Layout(tables.new_workspace(spark, label))


def _counts_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small result table of counts observed while writing."""
    return spark.createDataFrame(rows, schema)


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every raw row in Bronze (append, partitioned by ingestion date) and return what was written."""
    from wattline.sources import bronze as bronze_io

    layout = _layout(spark, "bronze")
    bronze_io.write_bronze(bronze_io.bronze_from_readings(_raw(spark, tables_dir)), layout.bronze, "append")
    return bronze_io.read_bronze(spark, layout.bronze)


def landing_csv_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw delivered CSV lines parsed by position, corrupt lines kept and marked."""
    from wattline.sources.landing import parse_landing_lines

    return parse_landing_lines(tables.read_table(spark, tables_dir, tables.LANDING_LINES))


def bronze_append_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the readings' files and then the landing files to Bronze, each exactly once.

    The run is repeated once more at the end, as a restart would be: with no
    new files it changes nothing.
    """
    from wattline.sources import appender
    from wattline.sources import bronze as bronze_io
    from wattline.sources.landing import parse_landing_lines

    layout = _layout(spark, "bronze-append")
    base = bronze_io.bronze_from_readings(_raw(spark, tables_dir))
    landing = bronze_io.bronze_from_landing(
        parse_landing_lines(tables.read_table(spark, tables_dir, tables.LANDING_LINES))
    )
    for rows in (base, landing, base, landing):
        appender.append_files_once(spark, rows, layout.bronze, layout.bronze_log)
    return appender.read_committed_bronze(spark, layout.bronze, layout.bronze_log)


def rejected_rows_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine of raw rows that cannot become readings, with reasons; return it."""
    from wattline.plans import jobs

    layout = _layout(spark, "quarantine")
    jobs.write_quarantine(_raw(spark, tables_dir), layout.quarantine)
    return spark.read.parquet(layout.quarantine).select(*jobs.QUARANTINE_COLUMNS)


def _silver_written(spark: SparkSession, tables_dir: str, label: str):
    from wattline.plans import jobs
    from wattline.sources import bronze as bronze_io

    layout = _layout(spark, label)
    bronze = bronze_io.bronze_from_readings(_raw(spark, tables_dir))
    summary = jobs.run_silver(spark, bronze, _households(spark, tables_dir), layout, DEFAULT)
    return layout, summary


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write Silver (by reading date) and the quarantine; return Silver read back."""
    from wattline.plans import jobs

    layout, _ = _silver_written(spark, tables_dir, "silver")
    return jobs.read_silver(spark, layout.silver)


def silver_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written partitioned by reading date and read back with its declared schema."""
    from wattline.plans import jobs

    layout, _ = _silver_written(spark, tables_dir, "silver-roundtrip")
    return jobs.read_silver(spark, layout.silver)


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the five Gold tables from Silver; one row per table with the rows written."""
    from wattline.plans import jobs

    layout, _ = _silver_written(spark, tables_dir, "gold")
    counts = jobs.run_gold(spark, layout, DEFAULT)
    return _counts_frame(spark, list(counts.items()), "table_name string, rows bigint")


def csv_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export each Gold table as a headed CSV folder; one row per report with its data lines."""
    from wattline.plans import jobs

    layout, _ = _silver_written(spark, tables_dir, "reports")
    jobs.run_gold(spark, layout, DEFAULT)
    counts = jobs.run_reports(spark, layout)
    return _counts_frame(spark, list(counts.items()), "report_name string, rows bigint")


def raw_to_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run Bronze, Silver, Gold and the CSV exports in order; one row per table written."""
    from wattline.plans import jobs

    layout = _layout(spark, "raw-to-reports")
    rows = jobs.raw_to_reports(spark, _raw(spark, tables_dir), _households(spark, tables_dir), layout, DEFAULT)
    return _counts_frame(spark, rows, "stage string, table_name string, rows bigint")


def _merged_late_delivery(spark: SparkSession, tables_dir: str) -> tuple:
    """The stored layers before and after the landing delivery; corrupt lines go to the quarantine."""
    from wattline.plans import lake
    from wattline.sources import appender
    from wattline.sources import bronze as bronze_io
    from wattline.sources.landing import parse_landing_lines
    from wattline.sources.store import Store

    layout = _layout(spark, "late-upsert")
    store = Store(spark, layout.path("lake"))
    households = _households(spark, tables_dir)
    before = lake.merge_delivery(store, bronze_io.bronze_from_readings(_raw(spark, tables_dir)), households)
    lines = parse_landing_lines(tables.read_table(spark, tables_dir, tables.LANDING_LINES))
    lines.where("is_corrupt").write.parquet(layout.quarantine)
    batch = bronze_io.bronze_from_landing(lines)
    files, _ = appender.batch_id_of(batch.select("_source_file").distinct())
    return before, lake.merge_delivery(store, batch, households, source=f"files {files}")


def late_data_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build Silver and Gold, then merge the late landing delivery, recomputing only affected meters.

    Returns the new Silver; it equals a full rebuild over the readings plus the late batch.
    """
    return silver_plan.public(_merged_late_delivery(spark, tables_dir)[1].read("silver"))


def late_delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Silver row that the late landing delivery added or changed."""
    from wattline.plans import lake

    return lake.changed_rows(*_merged_late_delivery(spark, tables_dir))


def bucketed_silver_merge(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    """Merge the readings of the last arrival date into Silver stored in buckets; per meter, what was rewritten."""
    from wattline.plans import lake
    from wattline.sources.bronze import bronze_from_readings
    from wattline.sources.store import Store

    store = Store(spark, tables.new_workspace(spark, "bucketed-silver"), buckets)
    bronze = bronze_from_readings(_raw(spark, tables_dir))
    last = bronze.agg(F.max("_ingestion_date")).first()[0]
    delivery = bronze.where(F.col("_ingestion_date") == F.lit(last))
    before = lake.merge_delivery(store, bronze.where(F.col("_ingestion_date") < F.lit(last)), _households(spark, tables_dir))
    after = lake.merge_delivery(store, delivery, _households(spark, tables_dir))
    return lake.merge_report(before, after, delivery)


def meter_replacement_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver per series of exchanged meters, stored with its hourly and daily rollups; returns the series."""
    from wattline.operators import series

    read = lambda name: tables.read_table(spark, tables_dir, name)
    layout = _layout(spark, "meter-series")
    raw = _raw(spark, tables_dir).unionByName(read(tables.EXCHANGE_READINGS))
    series.silver_series(raw, read(tables.EXCHANGES)).write.parquet(layout.path("series"))
    stored = spark.read.parquet(layout.path("series"))
    for name, rows in series.series_rollups(stored).items():
        rows.write.parquet(layout.path(name))
    return series.public_series(stored)


def gold_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish Gold from the readings before the last arrival month, then from all; rows per version and table."""
    from wattline.plans import jobs, lake
    from wattline.sources.store import Store

    store = Store(spark, tables.new_workspace(spark, "gold-versions"))
    raw, households = _raw(spark, tables_dir), _households(spark, tables_dir)
    last_month = F.date_trunc("month", F.lit(raw.agg(F.max("ingested_at")).first()[0])).cast("timestamp_ntz")
    for readings in (raw.where(F.col("ingested_at") < last_month), raw):
        lake.publish_gold(store, silver_plan.silver_from_raw(readings, households, DEFAULT, keep_helpers=True))
    current = store.current().number
    counts = [
        store.at(n).read(name).agg(F.count("*").alias("rows")).select(
            F.lit(n).alias("version"), F.lit(name).alias("table_name"), "rows", F.lit(n == current).alias("is_current")
        )
        for n in (1, 2)
        for name in jobs.GOLD_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def silver_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which delivered file each cleaned reading's value came from."""
    return quality.value_lineage(clean.clean_readings(_raw(spark, tables_dir), DEFAULT, with_source=True))


def late_arrival_watermark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of readings per gateway and day that arrive later than several bounds."""
    return quality.late_share_by_bound(clean.parse_readings(_raw(spark, tables_dir)))


def utc_hourly_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly consumption by the clock hours of UTC."""
    return rollup.utc_hourly_consumption(_silver(spark, tables_dir))


# ----------------------------------------------------------------- forecasts, labels and models

# As-of moment used by the registered as-of query: mid-way through the delivery span.
AS_OF_DEFAULT = "2026-04-15 00:00:00"


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.LABELS)


def exponential_smoothing_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponentially smoothed daily totals per meter (alpha 0.3) as next-day forecasts."""
    from wattline.operators import forecast

    return forecast.exponential_smoothing_forecast(rollup.daily_peak_hour(_clean(spark, tables_dir)), 0.3)


def week_ahead_city_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected load per city for every hour of the coming week, after a backtest over the last one."""
    from wattline.operators import forecast

    return forecast.week_ahead_city_load(_silver(spark, tables_dir))


def forecast_error_mape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAPE and bias of the 7-row moving average used as a next-day forecast, per meter."""
    from wattline.operators import forecast

    trends = rollup.trend_rows(rollup.daily_rollup(_silver(spark, tables_dir)), None, DEFAULT)
    return forecast.forecast_error_mape(trends)


def detection_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled outages and spikes the alert rules caught, and false alarms in normal periods."""
    from wattline.operators import labels

    alerts = alerts_ops.anomaly_alerts(_silver(spark, tables_dir), DEFAULT, ordered=False)
    return labels.detection_recall(alerts, _labels(spark, tables_dir))


def spike_factor_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of candidate spike factors 2.0..6.0 against labelled spikes and normal periods."""
    from wattline.operators import labels

    rolling = detect.rolling_window_stats(_clean(spark, tables_dir), DEFAULT)
    return labels.spike_factor_tuning(rolling, _labels(spark, tables_dir))


def severity_band_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of candidate severity thresholds against confirmed faults."""
    from wattline.operators import labels

    alerts = alerts_ops.anomaly_alerts(_silver(spark, tables_dir), DEFAULT, ordered=False)
    return labels.severity_band_calibration(alerts, _labels(spark, tables_dir))


def anomaly_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault likelihood of every reading from a logistic model trained on field labels."""
    from wattline.operators import models

    return models.anomaly_classifier(_silver(spark, tables_dir), _labels(spark, tables_dir))


def next_day_load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned next-day forecast per meter, beside the moving-average forecast."""
    from wattline.operators import models

    return models.next_day_load_model(rollup.daily_peak_hour(_clean(spark, tables_dir)))


def meter_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters grouped by their normalised weekday and weekend hourly load shapes."""
    from wattline.operators import models

    return models.meter_profile_clusters(rollup.hourly_rollup(_silver(spark, tables_dir)))


# ----------------------------------------------------------------- history


def fill_absent_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's hourly series with absent hours (gaps up to 24 h) filled from the reading before."""
    from wattline.operators import history

    return history.fill_absent_hours(_clean(spark, tables_dir), 24)


def daily_totals_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily meter totals as known on 2026-04-15 00:00, from the rows that had arrived by then."""
    from wattline.operators import history

    return history.daily_totals_as_of(_raw(spark, tables_dir), AS_OF_DEFAULT, DEFAULT)


def daily_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter-days whose total changed after the day closed (end of day + 6 h)."""
    from wattline.operators import history

    return history.daily_restatements(_raw(spark, tables_dir), 6)


def billing_month_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each household's measured and estimated energy per month."""
    from wattline.operators import billing

    return billing.monthly_statement(fill_absent_hours(spark, tables_dir))


def imputation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of two ways to fill a missing reading, per hour of day."""
    from wattline.operators import backtests

    return backtests.imputation_errors(_clean(spark, tables_dir))


def rule_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of changed readings that the alert rules would catch, per size of the change and hour of day."""
    from wattline.operators import backtests

    return backtests.rule_sensitivity(_clean(spark, tables_dir))


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Bronze, Silver and Gold, then compare their stored totals month by month."""
    from wattline.plans import jobs, reconcile
    from wattline.sources import bronze as bronze_io

    layout, _ = _silver_written(spark, tables_dir, "reconciliation")
    bronze_io.write_bronze(bronze_io.bronze_from_readings(_raw(spark, tables_dir)), layout.bronze)
    jobs.run_gold(spark, layout, DEFAULT)
    return reconcile.reconcile_layers(spark, layout)


def consumption_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each meter's daily use changed level for good."""
    from wattline.operators import shifts

    return shifts.level_shifts(daily_peak_hour(spark, tables_dir))
