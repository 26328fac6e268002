-- Each location's greatest finite temp_max per date.
SELECT location_name, weather_date, max(temp_max) AS high
FROM raw_daily
WHERE isfinite(temp_max)
GROUP BY ALL
