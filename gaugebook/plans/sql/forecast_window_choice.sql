-- The next-day error of five window sizes per location.
WITH origins AS (${shared/origins}),
scores AS (
    SELECT o.location_name, window_size, count(*) AS case_count,
        avg(abs(list_avg(o.recent[:window_size]) - t.high)) AS mae
    FROM (SELECT *, unnest([1, 3, 7, 14, 30]) AS window_size FROM origins) o
    JOIN origins t ON t.location_name = o.location_name AND t.weather_date = o.weather_date + 1
    GROUP BY ALL HAVING count(*) >= 30
)
SELECT * EXCLUDE (excess),
    window_size = min(window_size) FILTER (excess <= 1e-9) OVER (PARTITION BY location_name) AS is_best
FROM (SELECT *, mae - min(mae) OVER (PARTITION BY location_name) AS excess FROM scores)
