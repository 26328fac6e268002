-- Null and repeated keys per staged run.
WITH staged AS (
    SELECT 'raw_batches' AS table_name, run_ts, location_name, weather_date AS key_date FROM (${stage_normalize})
    UNION ALL
    SELECT 'forecast_batches', run_ts, location_name, forecast_date FROM forecast_batches
), numbered AS (
    SELECT *, location_name IS NULL OR key_date IS NULL AS has_null,
        row_number() OVER (PARTITION BY table_name, run_ts, location_name, key_date) AS copy_no
    FROM staged
)
SELECT table_name, run_ts, count(*) AS row_count, count(*) FILTER (has_null) AS null_key_rows,
    count(*) FILTER (copy_no = 2 AND NOT has_null) AS repeated_keys,
    null_key_rows = 0 AND (table_name = 'raw_batches' OR repeated_keys = 0) AS accepted
FROM numbered GROUP BY table_name, run_ts
