-- Temperature and rain per location by week, month and year.
WITH days AS (
    SELECT location_name, weather_date, max(temp_max) FILTER (isfinite(temp_max)) AS high,
        min(temp_min) FILTER (isfinite(temp_min)) AS low,
        max(precip_mm) FILTER (isfinite(precip_mm) AND precip_mm >= 0) AS rain
    FROM raw_daily GROUP BY ALL
)
SELECT location_name, grain, date_trunc(grain, weather_date)::DATE AS period_start, count(*)::INT AS day_count,
    avg(high) AS mean_high, max(high) AS max_high, min(low) AS min_low, sum(rain) AS rain_mm,
    count(*) FILTER (rain >= 1)::INT AS wet_days
FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM days)
GROUP BY ALL
