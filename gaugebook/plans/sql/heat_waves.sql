-- Runs of three or more days above the location's 90th percentile.
WITH highs AS (${shared/daily_highs}),
thresholds AS (
    SELECT location_name, list(high ORDER BY high)[(9 * count(*) + 9) // 10] AS threshold FROM highs GROUP BY ALL
),
hot AS (
    SELECT *, weather_date - row_number() OVER (PARTITION BY location_name ORDER BY weather_date)::INT AS run
    FROM highs JOIN thresholds USING (location_name) WHERE high > threshold
)
SELECT location_name, min(weather_date) AS start_date, max(weather_date) AS end_date, count(*)::INT AS day_count,
    threshold, max(high) AS peak_high, sum(high - threshold) AS excess_degrees
FROM hot GROUP BY location_name, threshold, run HAVING count(*) >= 3
