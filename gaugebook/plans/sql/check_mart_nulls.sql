-- The series with missing highs.
SELECT location_name, is_forecast, count(*) AS row_count, count(*) - count(temp_max) AS failures,
    min(observation_date) FILTER (temp_max IS NULL) AS first_failure,
    max(observation_date) FILTER (temp_max IS NULL) AS last_failure
FROM (${shared/stored_mart})
GROUP BY ALL HAVING failures > 0
