-- Degree days to a base of 18 per location and month.
WITH days AS (
    SELECT location_name, weather_date, last(temp_mean ORDER BY ingested_at, temp_mean) AS temperature
    FROM raw_daily WHERE isfinite(temp_mean) GROUP BY ALL
), months AS (
    SELECT location_name, date_trunc('month', weather_date)::DATE AS month_start, count(*)::INT AS day_count,
        sum(greatest(18 - temperature, 0)) AS heating, sum(greatest(temperature - 18, 0)) AS cooling
    FROM days GROUP BY ALL
)
SELECT *, sum(heating) OVER so_far AS heating_to_date, sum(cooling) OVER so_far AS cooling_to_date
FROM months
WINDOW so_far AS (PARTITION BY location_name, year(month_start) ORDER BY month_start)
