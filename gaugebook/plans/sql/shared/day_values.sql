-- Per streamed name and date, the greatest finite temp_max of the latest run.
WITH incoming AS (${shared/usable_rows})
SELECT location_name, weather_date, max(temp_max) FILTER (isfinite(temp_max)) AS temp_max
FROM (${shared/latest_run_rows})
GROUP BY ALL
