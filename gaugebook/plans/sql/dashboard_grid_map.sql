-- Monthly highs per five-degree cell, every site weighing the same.
WITH days AS (
    SELECT latitude, longitude, weather_date, max(temp_max) AS high
    FROM raw_daily WHERE isfinite(temp_max) AND abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL
), months AS (
    SELECT latitude, longitude, date_trunc('month', weather_date)::DATE AS month_start, avg(high) AS mean,
        max(high) AS peak
    FROM days GROUP BY ALL
)
SELECT floor(latitude / 5)::INT * 5 AS cell_lat, floor(longitude / 5)::INT * 5 AS cell_lon, month_start,
    count(*) AS site_count, avg(mean) AS mean_high, max(peak) AS max_high
FROM months GROUP BY ALL
