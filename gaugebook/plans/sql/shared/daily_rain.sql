-- Each location's greatest finite, non-negative precip_mm per date.
SELECT location_name, weather_date, max(precip_mm) AS rain
FROM raw_daily
WHERE isfinite(precip_mm) AND precip_mm >= 0
GROUP BY ALL
