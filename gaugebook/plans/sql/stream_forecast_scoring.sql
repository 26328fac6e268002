-- Every streamed issue against the streamed observation of its day.
WITH issues AS (
    SELECT location_name, forecast_date, run_ts AS issued_at, max(predicted_temp_max) AS predicted_temp_max
    FROM forecast_batches WHERE isfinite(predicted_temp_max) GROUP BY ALL
)
SELECT issues.*, temp_max AS observed_temp_max, predicted_temp_max - temp_max AS forecast_error
FROM issues JOIN (${shared/day_values}) d ON d.location_name = issues.location_name AND weather_date = forecast_date
WHERE temp_max IS NOT NULL
