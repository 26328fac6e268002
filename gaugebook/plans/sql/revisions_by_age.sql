-- Changes between successive reports of a site's day, by the day's age.
WITH reports AS (
    SELECT location_name, latitude, longitude, try_cast(date_text[:10] AS DATE) AS weather_date, run_ts,
        max(temp_max) AS high
    FROM raw_batches
    WHERE location_name IS NOT NULL AND regexp_matches(date_text, '^\d{4}-\d\d-\d\d') AND weather_date IS NOT NULL
        AND isfinite(temp_max)
    GROUP BY ALL
), pairs AS (
    SELECT (run_ts::DATE - weather_date)::INT AS age_days,
        abs(high - lead(high) OVER (
            PARTITION BY location_name, latitude, longitude, weather_date ORDER BY run_ts
        )) AS step
    FROM reports
)
SELECT age_days, count(*) AS pair_count, count(*) FILTER (step <> 0) AS revised_count, avg(step) AS mean_change,
    max(step) AS largest_change
FROM pairs WHERE step IS NOT NULL GROUP BY ALL
