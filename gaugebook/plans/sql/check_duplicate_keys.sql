-- The keys that a stored table holds more than once.
SELECT 'raw_daily' AS table_name, location_name, weather_date AS key_date, count(*) AS row_count,
    count(DISTINCT (latitude, longitude, temp_max, temp_min, temp_mean, precip_mm)) AS variants,
    max(ingested_at) AS last_written
FROM raw_daily GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'forecast_daily', location_name, forecast_date, count(*),
    count(DISTINCT (predicted_temp_max, model_name, train_start_date, train_end_date)), max(created_at)
FROM forecast_daily GROUP BY ALL HAVING count(*) > 1
