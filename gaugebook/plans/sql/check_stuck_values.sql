-- Runs of five or more days with the same high.
SELECT location_name, min(weather_date) AS start_date, max(weather_date) AS end_date, count(*)::INT AS day_count, high
FROM (
    SELECT *, weather_date - row_number() OVER (PARTITION BY location_name, high ORDER BY weather_date)::INT AS run
    FROM (${shared/daily_highs})
)
GROUP BY location_name, high, run HAVING count(*) >= 5
