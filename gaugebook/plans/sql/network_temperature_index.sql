-- Twenty alternations between location baselines and the monthly index.
WITH RECURSIVE iterated AS (
    SELECT 0 AS iteration, location_name, date_trunc('month', weather_date)::DATE AS month_start, avg(high) AS mean,
        0::DOUBLE AS temperature_index
    FROM (${shared/daily_highs})
    GROUP BY location_name, month_start HAVING count(*) >= 20
    UNION ALL
    SELECT iteration + 1, location_name, month_start, mean, avg(mean - baseline) OVER (PARTITION BY month_start)
    FROM (
        SELECT *, avg(mean - temperature_index) OVER (PARTITION BY location_name, month(month_start)) AS baseline
        FROM iterated WHERE iteration < 20
    )
)
SELECT month_start, count(*) AS location_count, any_value(temperature_index) AS temperature_index
FROM iterated WHERE iteration = 20 GROUP BY ALL
