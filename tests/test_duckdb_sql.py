"""Each query checked against an independent DuckDB statement on real and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from wattline import runs
from wattline.operators import duckdb_sql as ref

CASES = {
    "parse_readings": (runs.parse_readings, ref.PARSE_READINGS_SQL),
    "dedup_latest": (runs.dedup_latest, ref.DEDUP_LATEST_SQL),
    "validity_flags": (runs.validity_flags, ref.VALIDITY_FLAGS_SQL),
    "forward_fill": (runs.forward_fill, ref.FORWARD_FILL_SQL),
    "household_dimension": (runs.household_dimension, ref.HOUSEHOLD_DIMENSION_SQL),
    "enrich_households": (runs.enrich_households, ref.ENRICH_HOUSEHOLDS_SQL),
    "rolling_mean_7d": (runs.rolling_mean_7d, ref.ROLLING_MEAN_7D_SQL),
    "spike_flags": (runs.spike_flags, ref.SPIKE_FLAGS_SQL),
    "extended_zero_runs": (runs.extended_zero_runs, ref.EXTENDED_ZERO_RUNS_SQL),
    "hour_of_week_baseline": (runs.hour_of_week_baseline, ref.HOUR_OF_WEEK_BASELINE_SQL),
    "deviation_flags": (runs.deviation_flags, ref.DEVIATION_FLAGS_SQL),
    "silver_readings": (runs.silver_readings, ref.SILVER_CLEAN_SQL),
    "hourly_consumption": (runs.hourly_consumption, ref.HOURLY_CONSUMPTION_SQL),
    "daily_consumption": (runs.daily_consumption, ref.DAILY_CONSUMPTION_SQL),
    "daily_peak_hour": (runs.daily_peak_hour, ref.DAILY_PEAK_HOUR_SQL),
    "monthly_consumption": (runs.monthly_consumption, ref.MONTHLY_CONSUMPTION_SQL),
    "meter_attributes": (runs.meter_attributes, ref.METER_ATTRIBUTES_SQL),
    "consumption_trends": (runs.consumption_trends, ref.CONSUMPTION_TRENDS_SQL),
    "anomaly_alerts": (runs.anomaly_alerts, ref.ANOMALY_ALERTS_SQL),
    "rejected_rows_quarantine": (runs.rejected_rows_quarantine, ref.REJECTED_ROWS_QUARANTINE_SQL),
    "bronze_ingest": (runs.bronze_ingest, ref.BRONZE_INGEST_SQL),
    "landing_csv_parse": (runs.landing_csv_parse, ref.LANDING_CSV_PARSE_SQL),
    "duplicate_conflicts": (runs.duplicate_conflicts, ref.DUPLICATE_CONFLICTS_SQL),
    "quality_summary": (runs.quality_summary, ref.QUALITY_SUMMARY_SQL),
    "unmatched_households": (runs.unmatched_households, ref.UNMATCHED_HOUSEHOLDS_SQL),
    "meter_household_changes": (runs.meter_household_changes, ref.METER_HOUSEHOLD_CHANGES_SQL),
    "meter_health_scorecard": (runs.meter_health_scorecard, ref.METER_HEALTH_SCORECARD_SQL),
    "ingestion_file_audit": (runs.ingestion_file_audit, ref.INGESTION_FILE_AUDIT_SQL),
    "arrival_lag_summary": (runs.arrival_lag_summary, ref.ARRIVAL_LAG_SUMMARY_SQL),
    "meter_gap_report": (runs.meter_gap_report, ref.METER_GAP_REPORT_SQL),
    "meter_completeness_monthly": (runs.meter_completeness_monthly, ref.METER_COMPLETENESS_MONTHLY_SQL),
    "household_conflicts": (runs.household_conflicts, ref.HOUSEHOLD_CONFLICTS_SQL),
    "city_daily_load": (runs.city_daily_load, ref.CITY_DAILY_LOAD_SQL),
    "household_hourly_load": (runs.household_hourly_load, ref.HOUSEHOLD_HOURLY_LOAD_SQL),
    "alert_severity_summary": (runs.alert_severity_summary, ref.ALERT_SEVERITY_SUMMARY_SQL),
    "top_anomalous_meters_monthly": (runs.top_anomalous_meters_monthly, ref.TOP_ANOMALOUS_METERS_MONTHLY_SQL),
    "outage_events_by_city": (runs.outage_events_by_city, ref.OUTAGE_EVENTS_BY_CITY_SQL),
    "household_declared_vs_actual": (runs.household_declared_vs_actual, ref.HOUSEHOLD_DECLARED_VS_ACTUAL_SQL),
    "top_households_monthly": (runs.top_households_monthly, ref.TOP_HOUSEHOLDS_MONTHLY_SQL),
    "month_over_month_change": (runs.month_over_month_change, ref.MONTH_OVER_MONTH_CHANGE_SQL),
    "weekday_weekend_ratio": (runs.weekday_weekend_ratio, ref.WEEKDAY_WEEKEND_RATIO_SQL),
    "typical_day_profile_median": (runs.typical_day_profile_median, ref.TYPICAL_DAY_PROFILE_MEDIAN_SQL),
    "peak_demand_city_hour": (runs.peak_demand_city_hour, ref.PEAK_DEMAND_CITY_HOUR_SQL),
    "load_duration_curve": (runs.load_duration_curve, ref.LOAD_DURATION_CURVE_SQL),
    "house_type_hourly_profile": (runs.house_type_hourly_profile, ref.HOUSE_TYPE_HOURLY_PROFILE_SQL),
    "silver_lineage": (runs.silver_lineage, ref.SILVER_LINEAGE_SQL),
    "utc_hourly_consumption": (runs.utc_hourly_consumption, ref.UTC_HOURLY_CONSUMPTION_SQL),
    "late_arrival_watermark_report": (runs.late_arrival_watermark_report, ref.LATE_ARRIVAL_WATERMARK_SQL),
    "neighbour_comparison": (runs.neighbour_comparison, ref.NEIGHBOUR_COMPARISON_SQL),
    "sliding_peak_load": (runs.sliding_peak_load, ref.SLIDING_PEAK_LOAD_SQL),
    "city_house_type_cube": (runs.city_house_type_cube, ref.CITY_HOUSE_TYPE_CUBE_SQL),
    "daily_load_shape_matrix": (runs.daily_load_shape_matrix, ref.DAILY_LOAD_SHAPE_MATRIX_SQL),
    "fill_absent_hours": (runs.fill_absent_hours, ref.FILL_ABSENT_HOURS_SQL),
    "daily_totals_as_of": (runs.daily_totals_as_of, ref.DAILY_TOTALS_AS_OF_SQL),
    "exponential_smoothing_forecast": (runs.exponential_smoothing_forecast, ref.EXPONENTIAL_SMOOTHING_FORECAST_SQL),
    "forecast_error_mape": (runs.forecast_error_mape, ref.FORECAST_ERROR_MAPE_SQL),
    "detection_recall": (runs.detection_recall, ref.DETECTION_RECALL_SQL),
    "spike_factor_tuning": (runs.spike_factor_tuning, ref.SPIKE_FACTOR_TUNING_SQL),
    "bronze_append_restart": (runs.bronze_append_restart, ref.BRONZE_APPEND_RESTART_SQL),
    "late_data_upsert": (runs.late_data_upsert, ref.LATE_DATA_UPSERT_SQL),
    "gold_build": (runs.gold_build, ref.GOLD_BUILD_SQL),
    "csv_report_export": (runs.csv_report_export, ref.CSV_REPORT_EXPORT_SQL),
    "raw_to_reports": (runs.raw_to_reports, ref.RAW_TO_REPORTS_SQL),
    "billing_month_statement": (runs.billing_month_statement, ref.BILLING_MONTH_STATEMENT_SQL),
    "imputation_backtest": (runs.imputation_backtest, ref.IMPUTATION_BACKTEST_SQL),
    "rule_sensitivity": (runs.rule_sensitivity, ref.RULE_SENSITIVITY_SQL),
    "layer_reconciliation": (runs.layer_reconciliation, ref.LAYER_RECONCILIATION_SQL),
    "consumption_level_shifts": (runs.consumption_level_shifts, ref.CONSUMPTION_LEVEL_SHIFTS_SQL),
    "daily_restatements": (runs.daily_restatements, ref.DAILY_RESTATEMENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_query_matches_duckdb_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables_dir), duck(tables_dir, sql))
