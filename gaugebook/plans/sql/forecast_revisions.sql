-- The moves of each day's forecast from issue to issue.
WITH issues AS (
    SELECT location_name, forecast_date, valid_from, max(predicted_temp_max) AS prediction
    FROM forecast_snapshot WHERE isfinite(predicted_temp_max) GROUP BY ALL
), moves AS (
    SELECT *, abs(prediction - lag(prediction) OVER (
        PARTITION BY location_name, forecast_date ORDER BY valid_from
    )) AS step
    FROM issues
)
SELECT location_name, forecast_date, count(*) AS issue_count, arg_min(prediction, valid_from) AS first_prediction,
    arg_max(prediction, valid_from) AS last_prediction, coalesce(sum(step), 0) AS total_change,
    coalesce(max(step), 0) AS largest_change
FROM moves GROUP BY ALL
