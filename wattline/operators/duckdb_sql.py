"""DuckDB statements that state what the cleaning, detection and Gold queries return.

They read the input tables as views named after them (``meter_readings``,
``household_info``) and are used by the tests to check the Spark operators
on real tables.  They are written independently of the Spark plans: the
rolling mean uses a true time-range frame and the de-duplication a ranking.
Exact comparisons use whole micro-kWh in DECIMAL(38,0).
"""

from __future__ import annotations

# Typed readings: strict timestamp form, decimal numbers with NaN and infinities kept.
TYPED_READINGS_CTE = r"""
parsed AS (
  SELECT meter_id, household_id,
         CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS timestamp,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DOUBLE)
              WHEN regexp_full_match(lower(t), '[+-]?nan') THEN 'NaN'::DOUBLE
              WHEN regexp_full_match(lower(t), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
              WHEN regexp_full_match(lower(t), '-inf(inity)?') THEN '-Infinity'::DOUBLE END AS units_consumed_raw,
         ingested_at, source_file
  FROM (SELECT *, regexp_replace(units_consumed, '^[ \t]+|[ \t]+$', '', 'g') AS t FROM meter_readings)
),
typed AS (
  SELECT * FROM parsed
  WHERE meter_id IS NOT NULL AND household_id IS NOT NULL AND timestamp IS NOT NULL
)"""

LATEST_COPY_CTE = TYPED_READINGS_CTE + r""",
dedup AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (
    PARTITION BY meter_id, timestamp
    ORDER BY ingested_at DESC NULLS LAST, units_consumed_raw DESC NULLS LAST,
             household_id ASC NULLS LAST, source_file ASC NULLS LAST) = 1
)"""

FILLED_CTE = LATEST_COPY_CTE + r""",
valid AS (
  SELECT *, COALESCE(units_consumed_raw IS NOT NULL AND isfinite(units_consumed_raw)
                     AND units_consumed_raw >= 0, false) AS is_valid
  FROM dedup
),
prev AS (
  SELECT *, last_value(CASE WHEN is_valid THEN units_consumed_raw END IGNORE NULLS) OVER (
           PARTITION BY meter_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_valid
  FROM valid
),
filled AS (
  SELECT meter_id, household_id, timestamp, units_consumed_raw, is_valid,
         CASE WHEN is_valid THEN units_consumed_raw ELSE COALESCE(prev_valid, 0.0) END AS units_consumed,
         (NOT is_valid AND prev_valid IS NOT NULL) AS is_imputed
  FROM prev
),
exact AS (
  SELECT *, CAST(CAST(CAST(units_consumed AS DECIMAL(18,6)) * 1000000 AS BIGINT) AS HUGEINT) AS micro
  FROM filled
)"""

FLAGGED_CTE = FILLED_CTE + r""",
rolled AS (
  SELECT *, count(*) OVER w AS readings_in_window, COALESCE(sum(micro) OVER w, 0) AS win_sum
  FROM exact
  WINDOW w AS (PARTITION BY meter_id ORDER BY timestamp
               RANGE BETWEEN INTERVAL 604800 SECONDS PRECEDING AND INTERVAL 1 SECOND PRECEDING)
),
spiked AS (
  SELECT *, CASE WHEN readings_in_window > 0 THEN CAST(win_sum AS DOUBLE) / readings_in_window / 1e6 END AS rolling_avg_7d,
         (readings_in_window >= 1 AND micro * readings_in_window > 3 * win_sum) AS is_spike
  FROM rolled
),
runs AS (
  SELECT *, count(CASE WHEN micro <> 0 THEN 1 END) OVER (
           PARTITION BY meter_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM spiked
),
zeroed AS (
  SELECT *, (micro = 0 AND sum(CASE WHEN micro = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY meter_id, run_id) >= 3)
           AS is_zero_extended
  FROM runs
),
weekly AS (
  SELECT *, CAST(dayofweek(timestamp) * 24 + hour(timestamp) AS INTEGER) AS hour_of_week FROM zeroed
),
profiled AS (
  SELECT *, count(*) OVER g AS how_n, sum(micro) OVER g AS how_s, sum(micro * micro) OVER g AS how_q
  FROM weekly
  WINDOW g AS (PARTITION BY meter_id, hour_of_week)
),
flagged AS (
  SELECT *, (how_n * how_q - how_s * how_s > 0
             AND (how_n * micro - how_s) * (how_n * micro - how_s) > 4 * (how_n * how_q - how_s * how_s)) AS is_deviation
  FROM profiled
)"""

HOUSEHOLD_DIMENSION_CTE = r"""
dim AS (
  SELECT household_id, city, house_type,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(t AS DOUBLE) END AS avg_daily_consumption
  FROM (
    SELECT *, regexp_replace(avg_daily_consumption, '^[ \t]+|[ \t]+$', '', 'g') AS t FROM household_info
    WHERE household_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY household_id
              ORDER BY city ASC NULLS LAST, house_type ASC NULLS LAST, avg_daily_consumption ASC NULLS LAST) = 1
  )
)"""

SILVER_CTE = FLAGGED_CTE + "," + HOUSEHOLD_DIMENSION_CTE + r""",
silver AS (
  SELECT f.meter_id, f.household_id, d.city, d.house_type, d.avg_daily_consumption, f.timestamp,
         f.units_consumed_raw, f.units_consumed, f.is_valid, f.is_imputed, f.rolling_avg_7d, f.is_spike,
         f.is_zero_extended, f.is_deviation, f.hour_of_week,
         f.micro, f.readings_in_window, f.win_sum
  FROM flagged f LEFT JOIN dim d ON f.household_id = d.household_id
)"""

DAILY_CTE = SILVER_CTE + r""",
peaks AS (
  SELECT meter_id, CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS INTEGER) AS peak_hour
  FROM silver
  QUALIFY row_number() OVER (PARTITION BY meter_id, CAST(timestamp AS DATE) ORDER BY micro DESC, timestamp ASC) = 1
),
daily_sums AS (
  SELECT meter_id, CAST(timestamp AS DATE) AS date, household_id,
         sum(micro) AS s, count(*) AS n,
         CAST(sum(CAST(is_spike AS INTEGER) + CAST(is_zero_extended AS INTEGER) + CAST(is_deviation AS INTEGER)) AS BIGINT)
           AS anomaly_count
  FROM silver GROUP BY ALL
),
daily AS (
  SELECT d.meter_id, d.date, d.household_id, CAST(d.s AS DOUBLE) / 1e6 AS total_kwh_daily,
         CAST(d.s AS DOUBLE) / d.n / 1e6 AS avg_hourly_kwh, d.anomaly_count, p.peak_hour, d.s, d.n
  FROM daily_sums d JOIN peaks p USING (meter_id, date)
)"""

PARSE_READINGS_SQL = "WITH " + TYPED_READINGS_CTE + """
SELECT meter_id, household_id, timestamp, units_consumed_raw, ingested_at, source_file FROM typed"""

DEDUP_LATEST_SQL = "WITH " + LATEST_COPY_CTE + """
SELECT meter_id, household_id, timestamp, units_consumed_raw, ingested_at, source_file FROM dedup"""

VALIDITY_FLAGS_SQL = "WITH " + FILLED_CTE + """
SELECT meter_id, timestamp, units_consumed_raw, is_valid FROM valid"""

FORWARD_FILL_SQL = "WITH " + FILLED_CTE + """
SELECT meter_id, household_id, timestamp, units_consumed_raw, is_valid, units_consumed, is_imputed FROM filled"""

HOUSEHOLD_DIMENSION_SQL = "WITH " + HOUSEHOLD_DIMENSION_CTE + """
SELECT household_id, city, house_type, avg_daily_consumption FROM dim"""

ENRICH_HOUSEHOLDS_SQL = "WITH " + FILLED_CTE + "," + HOUSEHOLD_DIMENSION_CTE + """
SELECT f.meter_id, f.household_id, f.timestamp, f.units_consumed, d.city, d.house_type, d.avg_daily_consumption
FROM filled f LEFT JOIN dim d ON f.household_id = d.household_id"""

ROLLING_MEAN_7D_SQL = "WITH " + FLAGGED_CTE + """
SELECT meter_id, timestamp, units_consumed, readings_in_window, rolling_avg_7d FROM spiked"""

SPIKE_FLAGS_SQL = "WITH " + FLAGGED_CTE + """
SELECT meter_id, timestamp, units_consumed, rolling_avg_7d, is_spike FROM spiked"""

EXTENDED_ZERO_RUNS_SQL = "WITH " + FLAGGED_CTE + """
SELECT meter_id, min(timestamp) AS run_start, max(timestamp) AS run_end, count(*) AS readings,
       count(*) FILTER (WHERE NOT is_valid) AS invalid_readings
FROM runs
WHERE micro = 0
GROUP BY meter_id, run_id
HAVING count(*) >= 3"""

HOUR_OF_WEEK_BASELINE_SQL = "WITH " + FLAGGED_CTE + """
SELECT meter_id, hour_of_week, count(*) AS n, avg(units_consumed) AS mean, stddev_pop(units_consumed) AS std_pop
FROM weekly GROUP BY meter_id, hour_of_week"""

DEVIATION_FLAGS_SQL = "WITH " + FLAGGED_CTE + """
SELECT meter_id, timestamp, hour_of_week, units_consumed, is_deviation FROM flagged"""

HOURLY_CONSUMPTION_SQL = "WITH " + SILVER_CTE + """
SELECT meter_id, date_trunc('hour', timestamp) AS hour_start, avg(units_consumed) AS avg_kwh,
       min(units_consumed) AS min_kwh, max(units_consumed) AS max_kwh, CAST(sum(micro) AS DOUBLE) / 1e6 AS sum_kwh
FROM silver GROUP BY ALL"""

DAILY_CONSUMPTION_SQL = "WITH " + DAILY_CTE + """
SELECT meter_id, date, household_id, total_kwh_daily, avg_hourly_kwh, anomaly_count, peak_hour FROM daily"""

DAILY_PEAK_HOUR_SQL = "WITH " + FILLED_CTE + """
SELECT meter_id, date, peak_ts, CAST(hour(peak_ts) AS INTEGER) AS peak_hour, peak_kwh, total_kwh
FROM (
  SELECT meter_id, CAST(timestamp AS DATE) AS date,
         first(timestamp ORDER BY micro DESC, timestamp ASC) AS peak_ts,
         max(units_consumed) AS peak_kwh, CAST(sum(micro) AS DOUBLE) / 1e6 AS total_kwh
  FROM exact GROUP BY ALL
)"""

MONTHLY_CONSUMPTION_SQL = "WITH " + DAILY_CTE + """
SELECT household_id, strftime(date, '%Y-%m') AS month,
       CAST(sum(s) AS DOUBLE) / 1e6 AS total_kwh_monthly,
       CAST(sum(s) AS DOUBLE) / count(*) / 1e6 AS avg_daily_kwh,
       CAST(sum(anomaly_count) AS BIGINT) AS total_anomalies,
       count(*) AS days_recorded,
       CAST((2 * sum(anomaly_count) * 10000 + count(*) * 24) // (2 * count(*) * 24) AS DOUBLE) / 10000 AS anomaly_rate
FROM daily GROUP BY ALL"""

METER_ATTRIBUTES_SQL = "WITH " + SILVER_CTE + """
SELECT meter_id, household_id, city, house_type FROM silver
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY timestamp DESC) = 1"""

CONSUMPTION_TRENDS_SQL = "WITH " + DAILY_CTE + r""",
attrs AS (
  SELECT meter_id, city, house_type FROM silver
  QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY timestamp DESC) = 1
),
sma AS (
  SELECT *, sum(s) OVER w AS sma_s, count(*) OVER w AS sma_n FROM daily
  WINDOW w AS (PARTITION BY meter_id ORDER BY date, household_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT t.meter_id, a.city, a.house_type, t.date,
       CAST((2 * s + 1000) // 2000 AS DOUBLE) / 1000 AS total_kwh_daily,
       CAST((2 * s + n * 1000) // (2 * n * 1000) AS DOUBLE) / 1000 AS avg_hourly_kwh,
       t.peak_hour,
       CAST((2 * sma_s + sma_n * 1000) // (2 * sma_n * 1000) AS DOUBLE) / 1000 AS sma_7day,
       t.anomaly_count
FROM sma t LEFT JOIN attrs a USING (meter_id)"""

SILVER_CLEAN_SQL = "WITH " + SILVER_CTE + """
SELECT meter_id, household_id, city, house_type, avg_daily_consumption, timestamp, units_consumed_raw,
       units_consumed, is_valid, is_imputed, rolling_avg_7d, is_spike, is_zero_extended, is_deviation, hour_of_week
FROM silver"""

ALERTS_CTE = SILVER_CTE + r""",
alert_rows AS (
  SELECT s.*, t.anomaly_type FROM silver s
  JOIN (VALUES ('SPIKE'), ('ZERO_EXTENDED'), ('DEVIATION')) t(anomaly_type)
    ON (t.anomaly_type = 'SPIKE' AND s.is_spike)
    OR (t.anomaly_type = 'ZERO_EXTENDED' AND s.is_zero_extended)
    OR (t.anomaly_type = 'DEVIATION' AND s.is_deviation)
),
expectation AS (
  SELECT *, COALESCE(rolling_avg_7d, avg_daily_consumption / 24) AS expected_value,
         CASE WHEN rolling_avg_7d IS NOT NULL THEN (readings_in_window * micro - win_sum) * 100
              ELSE (24 * micro - CAST(CAST(CAST(avg_daily_consumption AS DECIMAL(18,6)) * 1000000 AS BIGINT) AS HUGEINT)) * 100 END AS num,
         CASE WHEN rolling_avg_7d IS NOT NULL THEN win_sum
              ELSE CAST(CAST(CAST(avg_daily_consumption AS DECIMAL(18,6)) * 1000000 AS BIGINT) AS HUGEINT) END AS den
  FROM alert_rows
),
pct AS (
  SELECT *, CASE WHEN expected_value > 0 AND den > 0 THEN
           (CASE WHEN num < 0 THEN -1 ELSE 1 END) * CAST((2 * abs(num) * 100 + den) // (2 * den) AS DOUBLE) / 100 END
           AS deviation_pct
  FROM expectation
),
alerts AS (
  SELECT meter_id, household_id, city, timestamp, units_consumed, expected_value, anomaly_type, deviation_pct,
         CASE WHEN abs(deviation_pct) >= 200 THEN 'HIGH' WHEN abs(deviation_pct) >= 75 THEN 'MEDIUM' ELSE 'LOW' END AS severity
  FROM pct
)"""

ANOMALY_ALERTS_SQL = "WITH " + ALERTS_CTE + """
SELECT meter_id, household_id, timestamp, units_consumed, expected_value, anomaly_type, deviation_pct, severity
FROM alerts
ORDER BY timestamp, meter_id, anomaly_type"""

# ----------------------------------------------------------------- landing, quarantine and Bronze

REJECT_REASON_SQL = r"""CASE WHEN meter_id IS NULL THEN 'missing_meter_id'
     WHEN household_id IS NULL THEN 'missing_household_id'
     WHEN NOT COALESCE(regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
          OR try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_timestamp' END"""

REJECTED_ROWS_QUARANTINE_SQL = """
SELECT meter_id, household_id, timestamp, units_consumed, source_file, ingested_at, reason
FROM (SELECT *, """ + REJECT_REASON_SQL + """ AS reason FROM meter_readings)
WHERE reason IS NOT NULL"""

BRONZE_INGEST_SQL = """
SELECT meter_id, household_id, timestamp, units_consumed, ingested_at AS _ingestion_time,
       CAST(ingested_at AS DATE) AS _ingestion_date, source_file AS _source_file
FROM meter_readings"""

LANDING_CSV_PARSE_SQL = r"""
WITH f AS (
  SELECT file_name, line_no, arrived_at, regexp_extract_all(line, '(?:^|,)("[^"]*"|[^,]*)', 1) AS parts
  FROM landing_csv_lines WHERE line_no <> 1 AND line <> ''
),
g AS (
  SELECT *, [CASE WHEN regexp_full_match(x, '".*"') THEN x[2:-2] ELSE x END FOR x IN parts] AS u FROM f
)
SELECT file_name, line_no,
       NULLIF(u[1], '') AS meter_id, NULLIF(u[2], '') AS household_id,
       NULLIF(u[3], '') AS timestamp, NULLIF(u[4], '') AS units_consumed,
       len(parts) <> 4 AS is_corrupt, arrived_at
FROM g"""

# ----------------------------------------------------------------- audits

DUPLICATE_CONFLICTS_SQL = "WITH " + LATEST_COPY_CTE + """
SELECT t.meter_id, t.timestamp, count(*) AS copies,
       count(DISTINCT t.units_consumed_raw) + max(CASE WHEN t.units_consumed_raw IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       min(t.ingested_at) AS first_ingested_at, max(t.ingested_at) AS last_ingested_at,
       any_value(d.units_consumed_raw) AS kept_value,
       count(DISTINCT t.units_consumed_raw) + max(CASE WHEN t.units_consumed_raw IS NULL THEN 1 ELSE 0 END) > 1 AS is_conflict
FROM typed t JOIN dedup d USING (meter_id, timestamp)
GROUP BY t.meter_id, t.timestamp
HAVING count(*) >= 2"""

QUALITY_SUMMARY_SQL = "WITH " + SILVER_CTE + """
SELECT (SELECT count(*) FROM silver) AS total_rows,
       (SELECT count(*) FROM silver WHERE NOT is_valid) AS invalid_rows,
       (SELECT count(*) FROM silver WHERE is_imputed) AS imputed_rows,
       (SELECT count(*) FROM silver WHERE is_spike) AS spike_rows,
       (SELECT count(*) FROM silver WHERE is_zero_extended) AS zero_extended_rows,
       (SELECT count(*) FROM silver WHERE is_deviation) AS deviation_rows,
       (SELECT count(*) FROM parsed WHERE meter_id IS NULL OR household_id IS NULL OR timestamp IS NULL) AS rejected_rows,
       (SELECT count(*) FROM typed) - (SELECT count(*) FROM silver) AS duplicate_rows"""

UNMATCHED_HOUSEHOLDS_SQL = "WITH " + SILVER_CTE + """
SELECT household_id, count(*) AS readings, count(DISTINCT meter_id) AS meters, min(timestamp) AS first_ts,
       max(timestamp) AS last_ts, CAST(sum(micro) AS DOUBLE) / 1e6 AS kwh
FROM silver
WHERE household_id NOT IN (SELECT household_id FROM household_info WHERE household_id IS NOT NULL)
GROUP BY household_id"""

METER_HOUSEHOLD_CHANGES_SQL = "WITH " + LATEST_COPY_CTE + """
SELECT meter_id, timestamp AS changed_at, prev AS from_household, household_id AS to_household
FROM (SELECT *, lag(household_id) OVER (PARTITION BY meter_id ORDER BY timestamp) AS prev FROM dedup)
WHERE prev IS NOT NULL AND prev <> household_id"""

METER_HEALTH_SCORECARD_SQL = "WITH " + SILVER_CTE + """,
p AS (SELECT meter_id, count(*) AS n FROM typed GROUP BY meter_id)
SELECT s.meter_id, count(*) AS readings, any_value(p.n) - count(*) AS duplicates,
       count(*) FILTER (WHERE NOT is_valid) AS invalid, count(*) FILTER (WHERE is_imputed) AS imputed,
       count(*) FILTER (WHERE is_spike) AS spikes, count(*) FILTER (WHERE is_zero_extended) AS zero_extended,
       count(*) FILTER (WHERE is_deviation) AS deviations, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(DISTINCT household_id) AS households,
       count(*) FILTER (WHERE NOT is_valid) / count(*) AS invalid_share
FROM silver s JOIN p USING (meter_id) GROUP BY s.meter_id"""

INGESTION_FILE_AUDIT_SQL = r"""
WITH r AS (
  SELECT *, """ + REJECT_REASON_SQL + r""" AS reason,
         CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM meter_readings
)
SELECT source_file, count(*) AS rows, count(reason) AS rejected,
       count(*) - count(DISTINCT (meter_id, household_id, timestamp, units_consumed, source_file, ingested_at)) AS exact_repeats,
       count(DISTINCT meter_id) AS meters, min(ts) AS min_ts, max(ts) AS max_ts, min(ingested_at) AS arrived_at,
       max(date_diff('second', ts, ingested_at)) / 3600.0 AS max_lag_h
FROM r GROUP BY source_file"""

ARRIVAL_LAG_SUMMARY_SQL = "WITH " + TYPED_READINGS_CTE + """,
per_reading AS (
  SELECT meter_id, timestamp, date_diff('second', timestamp, min(ingested_at)) AS lag_s, count(*) AS copies
  FROM typed GROUP BY meter_id, timestamp
)
SELECT meter_id, CAST(timestamp AS DATE) AS date, count(*) AS readings, avg(lag_s) AS mean_lag_s,
       max(lag_s) AS max_lag_s, count(*) FILTER (WHERE lag_s > 86400) AS late_readings,
       count(*) FILTER (WHERE copies > 1) AS resent_readings
FROM per_reading GROUP BY ALL"""

METER_GAP_REPORT_SQL = "WITH " + LATEST_COPY_CTE + """
SELECT meter_id, timestamp AS last_before, nxt AS first_after, date_diff('second', timestamp, nxt) / 3600.0 - 1 AS gap_hours
FROM (SELECT *, lead(timestamp) OVER (PARTITION BY meter_id ORDER BY timestamp) AS nxt FROM dedup)
WHERE nxt IS NOT NULL AND date_diff('second', timestamp, nxt) > 3600"""

METER_COMPLETENESS_MONTHLY_SQL = "WITH " + LATEST_COPY_CTE + """,
hours AS (SELECT DISTINCT meter_id, date_trunc('hour', timestamp) AS h FROM dedup),
span AS (SELECT meter_id, min(h) AS lo, max(h) AS hi FROM hours GROUP BY meter_id),
months AS (
  SELECT meter_id, lo, hi, unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS m
  FROM span
),
covered AS (SELECT meter_id, date_trunc('month', h) AS m, count(*) AS c FROM hours GROUP BY ALL)
SELECT months.meter_id, strftime(months.m, '%Y-%m') AS month,
       date_diff('hour', greatest(lo, months.m), least(hi, months.m + INTERVAL 1 MONTH - INTERVAL 1 HOUR)) + 1 AS expected_hours,
       COALESCE(c, 0) AS covered_hours,
       COALESCE(c, 0) / (date_diff('hour', greatest(lo, months.m), least(hi, months.m + INTERVAL 1 MONTH - INTERVAL 1 HOUR)) + 1) AS completeness
FROM months LEFT JOIN covered ON months.meter_id = covered.meter_id AND months.m = covered.m"""

HOUSEHOLD_CONFLICTS_SQL = "WITH " + HOUSEHOLD_DIMENSION_CTE + """
SELECT h.household_id, count(*) AS rows, count(DISTINCT (h.city, h.house_type, h.avg_daily_consumption)) AS distinct_versions,
       count(DISTINCT h.city) AS cities, any_value(d.city) AS kept_city
FROM household_info h LEFT JOIN dim d USING (household_id)
WHERE h.household_id IS NOT NULL
GROUP BY h.household_id
HAVING count(DISTINCT (h.city, h.house_type, h.avg_daily_consumption)) > 1"""

# ----------------------------------------------------------------- analyses

CITY_DAILY_LOAD_SQL = "WITH " + SILVER_CTE + """
SELECT city, CAST(timestamp AS DATE) AS date, CAST(sum(micro) AS DOUBLE) / 1e6 AS total_kwh,
       count(DISTINCT meter_id) AS meters, count(*) AS readings,
       CAST(COALESCE(sum(micro) FILTER (WHERE is_imputed), 0) AS DOUBLE) / 1e6 AS imputed_kwh
FROM silver GROUP BY ALL"""

HOUSEHOLD_HOURLY_LOAD_SQL = "WITH " + SILVER_CTE + """
SELECT household_id, date_trunc('hour', timestamp) AS hour_start, CAST(sum(micro) AS DOUBLE) / 1e6 AS kwh,
       count(DISTINCT meter_id) AS meters, count(*) AS readings,
       count(*) FILTER (WHERE is_spike OR is_zero_extended OR is_deviation) AS anomalies
FROM silver GROUP BY ALL"""

ALERT_SEVERITY_SUMMARY_SQL = "WITH " + ALERTS_CTE + """
SELECT city, CAST(timestamp AS DATE) AS date, anomaly_type, severity, count(*) AS alerts, count(DISTINCT meter_id) AS meters
FROM alerts GROUP BY ALL"""

TOP_ANOMALOUS_METERS_MONTHLY_SQL = "WITH " + ALERTS_CTE + """,
per_meter AS (
  SELECT strftime(timestamp, '%Y-%m') AS month, meter_id, count(*) AS alerts,
         count(*) FILTER (WHERE severity = 'HIGH') AS high_alerts
  FROM alerts GROUP BY ALL
)
SELECT month, CAST(rank AS INTEGER) AS rank, meter_id, alerts, high_alerts FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY alerts DESC, meter_id) AS rank FROM per_meter
) WHERE rank <= 10"""

OUTAGE_EVENTS_BY_CITY_SQL = "WITH " + FLAGGED_CTE + "," + HOUSEHOLD_DIMENSION_CTE + """,
z AS (
  SELECT meter_id, run_id, min(timestamp) AS run_start, count(*) AS readings,
         arg_min(household_id, timestamp) AS first_household
  FROM runs WHERE micro = 0 GROUP BY meter_id, run_id HAVING count(*) >= 3
)
SELECT d.city, CAST(run_start AS DATE) AS date, count(*) AS outages, count(DISTINCT meter_id) AS meters,
       sum(readings) AS zero_readings, max(readings) AS longest
FROM z LEFT JOIN dim d ON z.first_household = d.household_id GROUP BY ALL"""

HOUSEHOLD_DECLARED_VS_ACTUAL_SQL = "WITH " + DAILY_CTE + """
SELECT d.household_id, count(DISTINCT date) AS days, CAST(sum(s) AS DOUBLE) / count(DISTINCT date) / 1e6 AS actual_daily_kwh,
       any_value(m.avg_daily_consumption) AS declared_daily_kwh,
       CASE WHEN any_value(m.avg_daily_consumption) <> 0
            THEN CAST(sum(s) AS DOUBLE) / count(DISTINCT date) / 1e6 / any_value(m.avg_daily_consumption) END AS ratio
FROM daily d LEFT JOIN dim m USING (household_id) GROUP BY d.household_id"""

MONTHLY_CTE = DAILY_CTE + """,
monthly AS (
  SELECT household_id, strftime(date, '%Y-%m') AS month, sum(s) AS s, CAST(sum(s) AS DOUBLE) / 1e6 AS total_kwh_monthly
  FROM daily GROUP BY ALL
)"""

TOP_HOUSEHOLDS_MONTHLY_SQL = "WITH " + MONTHLY_CTE + """
SELECT city, month, CAST(rank AS INTEGER) AS rank, household_id, total_kwh_monthly FROM (
  SELECT m.*, d.city, row_number() OVER (PARTITION BY d.city, m.month ORDER BY m.s DESC, m.household_id) AS rank
  FROM monthly m LEFT JOIN dim d USING (household_id)
) WHERE rank <= 5"""

MONTH_OVER_MONTH_CHANGE_SQL = "WITH " + MONTHLY_CTE + """
SELECT m.household_id, m.month, m.total_kwh_monthly, p.total_kwh_monthly AS prev_kwh,
       CASE WHEN p.s > 0 THEN (CASE WHEN m.s < p.s THEN -1 ELSE 1 END)
            * CAST((2 * abs(m.s - p.s) * 100 * 100 + p.s) // (2 * p.s) AS DOUBLE) / 100 END AS change_pct
FROM monthly m LEFT JOIN monthly p
  ON m.household_id = p.household_id
 AND p.month = strftime(strptime(m.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')"""

DAY_TOTALS_CTE = FILLED_CTE + """,
day_totals AS (
  SELECT meter_id, CAST(timestamp AS DATE) AS date, count(*) AS readings, sum(micro) AS s,
         CAST(sum(micro) AS DOUBLE) / 1e6 AS total_kwh
  FROM exact GROUP BY ALL
)"""

WEEKDAY_WEEKEND_RATIO_SQL = "WITH " + DAY_TOTALS_CTE + """,
w AS (
  SELECT meter_id,
         count(*) FILTER (WHERE dayofweek(date) NOT IN (0, 6)) AS weekday_days,
         count(*) FILTER (WHERE dayofweek(date) IN (0, 6)) AS weekend_days,
         CAST(sum(s) FILTER (WHERE dayofweek(date) NOT IN (0, 6)) AS DOUBLE)
           / count(*) FILTER (WHERE dayofweek(date) NOT IN (0, 6)) / 1e6 AS weekday_mean,
         CAST(sum(s) FILTER (WHERE dayofweek(date) IN (0, 6)) AS DOUBLE)
           / count(*) FILTER (WHERE dayofweek(date) IN (0, 6)) / 1e6 AS weekend_mean
  FROM day_totals GROUP BY meter_id
)
SELECT meter_id, weekday_days, weekend_days, weekday_mean, weekend_mean,
       CASE WHEN weekday_mean <> 0 THEN weekend_mean / weekday_mean END AS ratio
FROM w"""

TYPICAL_DAY_PROFILE_MEDIAN_SQL = "WITH " + FILLED_CTE + """
SELECT meter_id, CAST(hour AS INTEGER) AS hour, any_value(n) AS n, median(units_consumed) AS median_kwh,
       max(units_consumed) FILTER (WHERE rn = (n + 9) // 10) AS p10_kwh,
       max(units_consumed) FILTER (WHERE rn = (9 * n + 9) // 10) AS p90_kwh
FROM (
  SELECT meter_id, hour(timestamp) AS hour, units_consumed,
         row_number() OVER (PARTITION BY meter_id, hour(timestamp) ORDER BY micro) AS rn,
         count(*) OVER (PARTITION BY meter_id, hour(timestamp)) AS n
  FROM exact
) GROUP BY meter_id, hour"""

CITY_HOURS_CTE = SILVER_CTE + """,
attrs AS (
  SELECT meter_id, city, house_type FROM silver
  QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY timestamp DESC) = 1
),
hourly AS (
  SELECT meter_id, date_trunc('hour', timestamp) AS hour_start, sum(micro) AS s FROM silver GROUP BY ALL
),
city_hours AS (
  SELECT a.city, h.hour_start, sum(h.s) AS load, count(DISTINCT h.meter_id) AS meters
  FROM hourly h LEFT JOIN attrs a USING (meter_id) GROUP BY ALL
)"""

PEAK_DEMAND_CITY_HOUR_SQL = "WITH " + CITY_HOURS_CTE + """
SELECT city, CAST(hour_start AS DATE) AS date, hour_start AS peak_hour_start, CAST(load AS DOUBLE) / 1e6 AS peak_kwh, meters
FROM city_hours
QUALIFY row_number() OVER (PARTITION BY city, CAST(hour_start AS DATE) ORDER BY load DESC, hour_start) = 1"""

LOAD_DURATION_CURVE_SQL = "WITH " + CITY_HOURS_CTE + """
SELECT city, hour_start, row_number() OVER (PARTITION BY city ORDER BY load DESC, hour_start) AS rank,
       CAST(load AS DOUBLE) / 1e6 AS load_kwh,
       row_number() OVER (PARTITION BY city ORDER BY load DESC, hour_start) / count(*) OVER (PARTITION BY city) AS exceedance
FROM city_hours"""

HOUSE_TYPE_HOURLY_PROFILE_SQL = "WITH " + CITY_HOURS_CTE + """
SELECT a.house_type, CASE WHEN dayofweek(hour_start) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind,
       CAST(hour(hour_start) AS INTEGER) AS hour, CAST(sum(s) AS DOUBLE) / count(*) / 1e6 AS mean_kwh,
       count(*) AS meter_hours, count(DISTINCT h.meter_id) AS meters
FROM hourly h LEFT JOIN attrs a USING (meter_id) GROUP BY ALL"""

SLIDING_PEAK_LOAD_SQL = "WITH " + SILVER_CTE + """,
win AS (
  SELECT city, date_trunc('hour', timestamp) - k * INTERVAL 1 HOUR AS start, micro
  FROM silver, (SELECT unnest([0, 1, 2]) AS k)
),
loads AS (SELECT city, start, sum(micro) AS load FROM win GROUP BY ALL)
SELECT city, CAST(start AS DATE) AS date, start AS peak_window_start, CAST(load AS DOUBLE) / 1e6 AS peak_kwh
FROM loads
QUALIFY row_number() OVER (PARTITION BY city, CAST(start AS DATE) ORDER BY load DESC, start) = 1"""

CITY_HOUSE_TYPE_CUBE_SQL = "WITH " + SILVER_CTE + """
SELECT CASE WHEN GROUPING(city) = 0 AND GROUPING(house_type) = 0 THEN 'city_type'
            WHEN GROUPING(city) = 0 THEN 'city' WHEN GROUPING(house_type) = 0 THEN 'type' ELSE 'all' END AS level,
       city, house_type, strftime(timestamp, '%Y-%m') AS month, CAST(sum(micro) AS DOUBLE) / 1e6 AS total_kwh,
       count(DISTINCT meter_id) AS meters, count(DISTINCT household_id) AS households, count(*) AS readings
FROM silver
GROUP BY GROUPING SETS ((city, house_type, strftime(timestamp, '%Y-%m')), (city, strftime(timestamp, '%Y-%m')),
                        (house_type, strftime(timestamp, '%Y-%m')), (strftime(timestamp, '%Y-%m')))"""

# One conditional sum per hour of the day, 0..23.
_HOUR_SUMS = ", ".join(
    f"CAST(sum(micro) FILTER (WHERE hour(timestamp) = {h}) AS DOUBLE) / 1e6" for h in range(24)
)

DAILY_LOAD_SHAPE_MATRIX_SQL = "WITH " + FILLED_CTE + """
SELECT meter_id, date, hourly_kwh, total_kwh, CAST(len(list_filter(hourly_kwh, lambda x: x IS NOT NULL)) AS INTEGER) AS hours_present
FROM (
  SELECT meter_id, CAST(timestamp AS DATE) AS date, [""" + _HOUR_SUMS + """] AS hourly_kwh,
         CAST(sum(micro) AS DOUBLE) / 1e6 AS total_kwh
  FROM exact GROUP BY ALL
)"""

FILL_ABSENT_HOURS_SQL = "WITH " + FILLED_CTE + """,
g AS (
  SELECT *, date_trunc('hour', timestamp) AS h,
         lead(date_trunc('hour', timestamp)) OVER (PARTITION BY meter_id ORDER BY timestamp) AS nh
  FROM filled
),
made AS (
  SELECT meter_id, household_id, h + k * INTERVAL 1 HOUR AS timestamp, units_consumed
  FROM (SELECT *, unnest(range(1, CAST(date_diff('hour', h, nh) AS BIGINT))) AS k FROM g
        WHERE nh IS NOT NULL AND date_diff('hour', h, nh) - 1 BETWEEN 1 AND 24)
)
SELECT meter_id, household_id, timestamp, units_consumed, is_imputed, false AS is_filled FROM filled
UNION ALL
SELECT meter_id, household_id, timestamp, units_consumed, true, true FROM made"""

DAILY_TOTALS_AS_OF_SQL = "WITH " + DAY_TOTALS_CTE.replace(
    "FROM meter_readings)", "FROM meter_readings WHERE ingested_at <= TIMESTAMP '2026-04-15 00:00:00')"
) + """
SELECT meter_id, date, readings, total_kwh FROM day_totals"""

EXPONENTIAL_SMOOTHING_FORECAST_SQL = "WITH RECURSIVE " + DAY_TOTALS_CTE + """,
ordered AS (SELECT meter_id, date, total_kwh, row_number() OVER (PARTITION BY meter_id ORDER BY date) AS rn FROM day_totals),
smooth AS (
  SELECT meter_id, rn, date, total_kwh, total_kwh AS smoothed FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.meter_id, o.rn, o.date, o.total_kwh, 0.7 * s.smoothed + 0.3 * o.total_kwh
  FROM ordered o JOIN smooth s ON o.meter_id = s.meter_id AND o.rn = s.rn + 1
)
SELECT meter_id, date, total_kwh, smoothed, smoothed AS forecast_next_day FROM smooth"""

FORECAST_ERROR_MAPE_SQL = "WITH " + DAILY_CTE + """,
sma AS (
  SELECT *, CAST(sum(s) OVER w AS DOUBLE) / count(*) OVER w / 1e6 AS sma FROM daily
  WINDOW w AS (PARTITION BY meter_id ORDER BY date, household_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
scored AS (
  SELECT meter_id, CAST(s AS DOUBLE) / 1e6 AS actual,
         lag(sma) OVER (PARTITION BY meter_id ORDER BY date, household_id) AS forecast
  FROM sma
)
SELECT meter_id, count(*) AS days_scored, 100 * avg(abs(actual - forecast) / actual) AS mape,
       avg(forecast - actual) AS bias_kwh
FROM scored WHERE forecast IS NOT NULL AND actual > 0 GROUP BY meter_id"""

DETECTION_RECALL_SQL = "WITH " + ALERTS_CTE + """,
events AS (SELECT DISTINCT meter_id, start_ts, end_ts, kind, COALESCE(end_ts, start_ts) AS until FROM anomaly_labels),
kinds AS (SELECT * FROM (VALUES ('outage', 'ZERO_EXTENDED'), ('spike', 'SPIKE')) k(kind, anomaly_type)),
faults AS (SELECT e.*, k.anomaly_type FROM events e JOIN kinds k USING (kind)),
detected AS (
  SELECT kind, count(*) AS detected FROM faults f
  WHERE EXISTS (SELECT 1 FROM alerts a WHERE a.meter_id = f.meter_id AND a.anomaly_type = f.anomaly_type
                AND a.timestamp BETWEEN f.start_ts AND f.until)
  GROUP BY kind
),
false_alarms AS (
  SELECT k.kind, count(*) AS false_alarms FROM kinds k JOIN alerts a USING (anomaly_type)
  WHERE EXISTS (SELECT 1 FROM events e WHERE e.kind = 'normal' AND e.meter_id = a.meter_id
                AND a.timestamp BETWEEN e.start_ts AND e.until)
  GROUP BY k.kind
),
counts AS (SELECT kind, count(*) AS events FROM faults GROUP BY kind)
SELECT k.kind, COALESCE(c.events, 0) AS events, COALESCE(d.detected, 0) AS detected,
       CASE WHEN COALESCE(c.events, 0) > 0 THEN COALESCE(d.detected, 0) / c.events END AS recall,
       COALESCE(f.false_alarms, 0) AS false_alarms
FROM kinds k LEFT JOIN counts c USING (kind) LEFT JOIN detected d USING (kind) LEFT JOIN false_alarms f USING (kind)"""

SPIKE_FACTOR_TUNING_SQL = "WITH " + FLAGGED_CTE + """,
events AS (SELECT DISTINCT meter_id, start_ts, end_ts, kind, COALESCE(end_ts, start_ts) AS until FROM anomaly_labels),
pos AS (SELECT r.* FROM rolled r WHERE EXISTS (SELECT 1 FROM events e WHERE e.kind = 'spike' AND e.meter_id = r.meter_id AND e.start_ts = r.timestamp)),
neg AS (SELECT r.* FROM rolled r WHERE EXISTS (SELECT 1 FROM events e WHERE e.kind = 'normal' AND e.meter_id = r.meter_id
                                              AND r.timestamp BETWEEN e.start_ts AND e.until)),
factors AS (SELECT 2.0 + 0.5 * i AS factor, CAST(20 + 5 * i AS HUGEINT) AS f10 FROM range(0, 9) t(i)),
scored AS (
  SELECT f.factor,
         (SELECT count(*) FROM pos WHERE readings_in_window >= 1 AND 10 * micro * readings_in_window > f.f10 * win_sum) AS tp,
         (SELECT count(*) FROM neg WHERE readings_in_window >= 1 AND 10 * micro * readings_in_window > f.f10 * win_sum) AS fp,
         (SELECT count(*) FROM pos) - (SELECT count(*) FROM pos WHERE readings_in_window >= 1 AND 10 * micro * readings_in_window > f.f10 * win_sum) AS fn
  FROM factors f
),
f1 AS (SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1 FROM scored)
SELECT CAST(factor AS DOUBLE) AS factor, tp, fp, fn, f1,
       COALESCE(f1 IS NOT NULL AND row_number() OVER (ORDER BY f1 DESC NULLS LAST, factor) = 1, false) AS is_best
FROM f1"""

# ----------------------------------------------------------------- landing batches, streams and job reports

LANDING_AS_READINGS_CTE = r"""
landing_rows AS (
  SELECT meter_id, household_id, timestamp, units_consumed, file_name AS source_file, arrived_at AS ingested_at
  FROM (""" + LANDING_CSV_PARSE_SQL + r""")
)"""

BRONZE_APPEND_RESTART_SQL = "WITH " + LANDING_AS_READINGS_CTE + """
SELECT meter_id, household_id, timestamp, units_consumed, ingested_at AS _ingestion_time,
       CAST(ingested_at AS DATE) AS _ingestion_date, source_file AS _source_file
FROM (SELECT meter_id, household_id, timestamp, units_consumed, source_file, ingested_at FROM meter_readings
      UNION ALL SELECT * FROM landing_rows)"""

# Silver over the readings plus the late landing delivery: the same statement with both as input.
LATE_DATA_UPSERT_SQL = "WITH " + LANDING_AS_READINGS_CTE + ", " + SILVER_CTE.replace(
    "FROM meter_readings)",
    "FROM (SELECT meter_id, household_id, timestamp, units_consumed, source_file, ingested_at FROM meter_readings "
    "UNION ALL SELECT * FROM landing_rows))",
) + """
SELECT meter_id, household_id, city, house_type, avg_daily_consumption, timestamp, units_consumed_raw,
       units_consumed, is_valid, is_imputed, rolling_avg_7d, is_spike, is_zero_extended, is_deviation, hour_of_week
FROM silver"""

STREAM_HOURLY_ROLLUP_SQL = "WITH " + FILLED_CTE + """
SELECT meter_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS readings,
       CAST(sum(micro) AS DOUBLE) / 1e6 / count(*) AS avg_kwh, min(units_consumed_raw) AS min_kwh,
       max(units_consumed_raw) AS max_kwh, CAST(sum(micro) AS DOUBLE) / 1e6 AS sum_kwh
FROM exact WHERE is_valid GROUP BY ALL"""

STREAM_QUALITY_COUNTERS_SQL = "WITH " + TYPED_READINGS_CTE + """,
flags AS (
  SELECT p.*, date_trunc('hour', ingested_at) AS arrival_hour,
         (meter_id IS NULL OR household_id IS NULL OR timestamp IS NULL) AS rejected
  FROM parsed p
)
SELECT arrival_hour, count(*) AS rows, count(*) FILTER (WHERE rejected) AS rejected,
       count(*) FILTER (WHERE NOT rejected AND NOT COALESCE(units_consumed_raw >= 0 AND isfinite(units_consumed_raw), false))
         AS invalid_values,
       count(*) FILTER (WHERE NOT rejected AND date_diff('second', timestamp, ingested_at) > 86400) AS late_rows
FROM flags GROUP BY arrival_hour"""

GOLD_BUILD_SQL = "WITH " + DAILY_CTE + """
SELECT 'hourly_consumption' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT meter_id, date_trunc('hour', timestamp) FROM silver)) AS rows
UNION ALL SELECT 'daily_consumption', (SELECT count(*) FROM daily)
UNION ALL SELECT 'monthly_consumption', (SELECT count(*) FROM (SELECT DISTINCT household_id, strftime(date, '%Y-%m') FROM daily))
UNION ALL SELECT 'consumption_trends', (SELECT count(*) FROM daily)
UNION ALL SELECT 'anomaly_alerts', (SELECT CAST(sum(anomaly_count) AS BIGINT) FROM daily)"""

CSV_REPORT_EXPORT_SQL = GOLD_BUILD_SQL.replace("AS table_name", "AS report_name")

RAW_TO_REPORTS_SQL = "WITH gold AS (" + GOLD_BUILD_SQL + "), silver_rows AS (" + SILVER_CLEAN_SQL + """)
SELECT 'bronze' AS stage, 'bronze' AS table_name, (SELECT count(*) FROM meter_readings) AS rows
UNION ALL SELECT 'silver', 'silver', (SELECT count(*) FROM silver_rows)
UNION ALL SELECT 'gold', table_name, rows FROM gold
UNION ALL SELECT 'report', table_name, rows FROM gold"""

# Brute force: every meter-day recomputed at its own close (end of day + 6 h) from the rows known then.
DAILY_RESTATEMENTS_SQL = "WITH " + DAY_TOTALS_CTE + r""",
closes AS (SELECT DISTINCT CAST(timestamp AS DATE) AS d FROM typed),
known AS (
  SELECT c.d, t.* FROM closes c JOIN typed t ON t.ingested_at <= c.d + INTERVAL 30 HOUR AND CAST(t.timestamp AS DATE) <= c.d
),
known_latest AS (
  SELECT * FROM known
  QUALIFY row_number() OVER (
    PARTITION BY d, meter_id, timestamp
    ORDER BY ingested_at DESC NULLS LAST, units_consumed_raw DESC NULLS LAST,
             household_id ASC NULLS LAST, source_file ASC NULLS LAST) = 1
),
known_filled AS (
  SELECT d, meter_id, timestamp,
         CASE WHEN ok THEN units_consumed_raw
              ELSE COALESCE(last_value(CASE WHEN ok THEN units_consumed_raw END IGNORE NULLS) OVER (
                     PARTITION BY d, meter_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) END AS v
  FROM (SELECT *, COALESCE(units_consumed_raw >= 0 AND isfinite(units_consumed_raw), false) AS ok FROM known_latest)
),
first AS (
  SELECT meter_id, d AS date, count(*) AS readings, sum(CAST(CAST(CAST(v AS DECIMAL(18,6)) * 1000000 AS BIGINT) AS HUGEINT)) AS s
  FROM known_filled WHERE CAST(timestamp AS DATE) = d GROUP BY ALL
)
SELECT f.meter_id, f.date, k.readings AS first_readings, f.readings AS final_readings,
       CAST(k.s AS DOUBLE) / 1e6 AS first_total, CAST(f.s AS DOUBLE) / 1e6 AS final_total,
       CAST(COALESCE(f.s - k.s, f.s) AS DOUBLE) / 1e6 AS delta_kwh
FROM day_totals f LEFT JOIN first k USING (meter_id, date)
WHERE k.s IS NULL OR abs(f.s - k.s) > 500"""

SUPPLY_RELIABILITY_SQL = "WITH " + SILVER_CTE + """,
steps AS (
  SELECT *, (micro <> 0 OR timestamp - lag(timestamp) OVER (PARTITION BY meter_id ORDER BY timestamp) > INTERVAL 1 HOUR) AS ends
  FROM silver
),
unbroken AS (
  SELECT *, count(*) FILTER (WHERE ends) OVER (PARTITION BY meter_id ORDER BY timestamp) AS unbroken_id FROM steps
),
outage AS (
  SELECT arg_min_null(city, timestamp) AS city, min(timestamp) AS run_start,
         count(DISTINCT date_trunc('hour', timestamp)) AS hours
  FROM unbroken WHERE micro = 0 GROUP BY meter_id, unbroken_id HAVING count(*) >= 3
),
fleet AS (
  SELECT city, strftime(timestamp, '%Y-%m') AS month, count(DISTINCT meter_id) AS meters FROM silver GROUP BY ALL
),
outages AS (
  SELECT city, strftime(run_start, '%Y-%m') AS month, count(*) AS outages, sum(hours) AS outage_hours FROM outage GROUP BY ALL
)
SELECT f.city, f.month, meters, COALESCE(outages, 0) AS outages, CAST(COALESCE(outage_hours, 0) AS BIGINT) AS outage_hours,
       COALESCE(outages, 0) / meters AS saifi, COALESCE(outage_hours, 0) / meters AS saidi_hours,
       outage_hours / outages AS caidi_hours
FROM fleet f LEFT JOIN outages o ON f.city IS NOT DISTINCT FROM o.city AND f.month = o.month"""


NEIGHBOUR_COMPARISON_SQL = "WITH " + MONTHLY_CTE + """,
homes AS (
  SELECT household_id, month, round(CAST(s AS DECIMAL(38,0)) / 1000) / 1000 AS kwh, d.city, d.house_type
  FROM monthly LEFT JOIN dim d USING (household_id)
),
ranked AS (
  SELECT *, count(*) OVER g AS peers, median(kwh) OVER g AS median_kwh, rank() OVER (g ORDER BY kwh) - 1 AS below
  FROM homes WINDOW g AS (PARTITION BY city, house_type, month)
)
SELECT household_id, month, kwh,
       CASE WHEN city IS NULL OR house_type IS NULL THEN 0 ELSE peers END AS peers,
       CASE WHEN city IS NOT NULL AND house_type IS NOT NULL THEN median_kwh END AS median_kwh,
       CASE WHEN city IS NOT NULL AND house_type IS NOT NULL THEN below / peers END AS share_below
FROM ranked"""


SILVER_LINEAGE_SQL = "WITH " + FILLED_CTE + """,
own AS (
  SELECT f.*, v.ingested_at, v.source_file FROM filled f JOIN valid v ON f.meter_id = v.meter_id AND f.timestamp = v.timestamp
),
origin AS (SELECT meter_id, timestamp, ingested_at, source_file FROM valid WHERE is_valid)
SELECT a.meter_id, a.timestamp, a.units_consumed, a.is_imputed, a.ingested_at AS _ingestion_time, a.source_file AS _source_file,
       o.timestamp AS value_timestamp, o.ingested_at AS value_ingestion_time, o.source_file AS value_source_file
FROM own a ASOF LEFT JOIN origin o ON a.meter_id = o.meter_id AND a.timestamp >= o.timestamp"""

UTC_HOURLY_CONSUMPTION_SQL = "WITH " + SILVER_CTE + """,
placed AS (SELECT *, date_trunc('hour', timestamp - INTERVAL 330 MINUTE) AS hour_start_utc FROM silver)
SELECT meter_id, hour_start_utc + INTERVAL 330 MINUTE AS hour_start, hour_start_utc, avg(units_consumed) AS avg_kwh,
       min(units_consumed) AS min_kwh, max(units_consumed) AS max_kwh, CAST(sum(micro) AS DOUBLE) / 1e6 AS sum_kwh
FROM placed GROUP BY meter_id, hour_start_utc"""

LATE_ARRIVAL_WATERMARK_SQL = "WITH " + TYPED_READINGS_CTE + """,
arrival AS (
  SELECT list_filter(string_split(source_file, '/')[:-2], lambda x: regexp_full_match(x, 'gw-[0-9]+'))[1] AS gateway,
         CAST(timestamp AS DATE) AS date, CAST(date_diff('second', timestamp, ingested_at) AS BIGINT) AS delay_s
  FROM typed
)
SELECT gateway, date, bound_days, count(*) AS arrivals, count(*) FILTER (WHERE delay_s > bound_days * 86400) AS late_arrivals,
       count(*) FILTER (WHERE delay_s > bound_days * 86400) / count(*) AS late_share, max(delay_s) AS max_delay_s
FROM arrival CROSS JOIN (SELECT CAST(unnest([1, 3, 7, 14]) AS INTEGER) AS bound_days) GROUP BY ALL"""

BILLING_MONTH_STATEMENT_SQL = "SELECT household_id, strftime(timestamp, '%Y-%m') AS month," + """
  COALESCE(sum(units_consumed) FILTER (NOT is_imputed), 0) AS measured_kwh,
  COALESCE(sum(units_consumed) FILTER (is_imputed), 0) AS estimated_kwh,
  sum(units_consumed) AS total_kwh,
  CASE WHEN sum(units_consumed) <> 0 THEN COALESCE(sum(units_consumed) FILTER (is_imputed), 0) / sum(units_consumed) END
    AS estimated_share,
  count(DISTINCT meter_id) AS meters, count(*) FILTER (is_imputed) AS estimated_readings
FROM (""" + FILL_ABSENT_HOURS_SQL + ") GROUP BY ALL"

IMPUTATION_BACKTEST_SQL = "WITH " + FILLED_CTE + """,
usable AS (
  SELECT *, dayofweek(timestamp) * 24 + hour(timestamp) AS slot FROM filled WHERE is_valid
),
slots AS (SELECT meter_id, slot, count(*) AS n, sum(units_consumed) AS s FROM usable GROUP BY ALL),
scored AS (
  SELECT u.timestamp, units_consumed AS x, (s - units_consumed) / (n - 1) AS usual,
         lag(units_consumed) OVER (PARTITION BY meter_id ORDER BY timestamp) AS latest, n
  FROM usable u JOIN slots USING (meter_id, slot)
),
errors AS (
  SELECT hour(timestamp) AS hour, x, unnest(['last_value', 'hour_of_week']) AS method,
         unnest([abs(latest - x), abs(usual - x)]) AS e
  FROM scored WHERE latest IS NOT NULL AND n > 1
)
SELECT method, CAST(hour AS INTEGER) AS hour, count(*) AS readings, avg(e) AS mae_kwh,
       CASE WHEN sum(x) <> 0 THEN sum(e) / sum(x) END AS error_share
FROM errors GROUP BY method, hour"""

# Values count twice, so that half a reading is whole; squares count four times.
RULE_SENSITIVITY_SQL = "WITH " + FLAGGED_CTE + """,
tested AS (
  SELECT f.factor, timestamp, CAST(2 * f.factor AS INTEGER) * micro AS x2, readings_in_window AS n, win_sum, how_n,
         2 * (how_s - micro) + CAST(2 * f.factor AS INTEGER) * micro AS s2,
         4 * (how_q - micro * micro) + CAST(2 * f.factor AS INTEGER) * CAST(2 * f.factor AS INTEGER) * micro * micro AS q4
  FROM flagged, (SELECT CAST(unnest([0, 0.5, 2, 3, 5, 10]) AS DOUBLE) AS factor) f
  WHERE is_valid AND units_consumed > 0
),
judged AS (
  SELECT factor, CAST(hour(timestamp) AS INTEGER) AS hour, n >= 1 AND x2 * n > 3 * 2 * win_sum AS spike,
         how_n * q4 - s2 * s2 > 0 AND (how_n * x2 - s2) * (how_n * x2 - s2) > 4 * (how_n * q4 - s2 * s2) AS deviation
  FROM tested
)
SELECT factor, hour, count(*) AS readings, count(*) FILTER (spike) AS spikes, count(*) FILTER (deviation) AS deviations,
       count(*) FILTER (spike OR deviation) AS caught, count(*) FILTER (spike OR deviation) / count(*) AS recall
FROM judged GROUP BY factor, hour"""

LAYER_RECONCILIATION_SQL = "WITH " + SILVER_CTE + """,
months AS (
  SELECT strftime(timestamp, '%Y-%m') AS month, count(*) AS n, sum(units_consumed) AS kwh,
         CAST(sum(CAST(is_spike AS INTEGER) + CAST(is_zero_extended AS INTEGER) + CAST(is_deviation AS INTEGER)) AS BIGINT) AS flags
  FROM silver GROUP BY ALL
)
SELECT month, n AS bronze_readings, n AS silver_rows, kwh AS silver_kwh, kwh AS hourly_kwh, kwh AS daily_kwh,
       kwh AS monthly_kwh, flags AS silver_flags, flags AS alerts, true AS balanced
FROM months"""

# Sums the squared differences of both parts directly; ``explained`` tells how good the best split is.
CONSUMPTION_LEVEL_SHIFTS_SQL = "WITH totals AS (SELECT meter_id, date, round(total_kwh, 3) AS x FROM (" + (
    DAILY_PEAK_HOUR_SQL
) + """)),
series AS (SELECT meter_id, list(x ORDER BY date) AS xs, list(date ORDER BY date) AS dates FROM totals GROUP BY meter_id),
splits AS (
  SELECT *, unnest(range(14, len(xs) - 13)) AS k, list_var_pop(xs) * len(xs) AS every FROM series
),
scored AS (
  SELECT *, k * list_var_pop(xs[:k]) + (len(xs) - k) * list_var_pop(xs[k + 1:]) AS remaining FROM splits
  WHERE list_min(xs) <> list_max(xs)
)
SELECT meter_id, dates[k + 1] AS shifted_on, k AS days_before, len(xs) - k AS days_after, list_avg(xs[:k]) AS before_kwh,
       list_avg(xs[k + 1:]) AS after_kwh, 1 - remaining / every AS explained
FROM scored QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY remaining, k) = 1"""
