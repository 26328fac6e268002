-- The latest observation of each day, or else its latest forecast.
FROM (
    SELECT location_name, weather_date, temp_max, false AS is_forecast, ingested_at AS written_at FROM raw_daily
    UNION ALL
    SELECT location_name, forecast_date, predicted_temp_max, true, created_at FROM forecast_daily
)
WHERE isfinite(temp_max)
QUALIFY 1 = row_number() OVER (
    PARTITION BY location_name, weather_date ORDER BY is_forecast, written_at DESC, temp_max DESC
)
