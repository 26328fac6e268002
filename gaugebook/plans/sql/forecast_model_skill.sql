-- Each model's error per lead time, against repeating the last high that it was trained on.
WITH incoming AS (${shared/usable_rows}),
highs AS (
    SELECT location_name, weather_date, max(temp_max) AS high
    FROM (${shared/upserted}) WHERE isfinite(temp_max) GROUP BY ALL
), cases AS (
    SELECT DISTINCT location_name, forecast_date, coalesce(model_name, 'unknown') AS model_name,
        train_end_date, predicted_temp_max
    FROM (FROM forecast_snapshot UNION ALL BY NAME FROM forecast_batches)
    WHERE isfinite(predicted_temp_max)
)
SELECT model_name, (forecast_date - train_end_date)::INT AS lead_days, count(*) AS case_count,
    avg(abs(predicted_temp_max - target.high)) AS mae, avg(abs(origin.high - target.high)) AS persistence_mae,
    1 - mae / nullif(persistence_mae, 0) AS skill
FROM cases
JOIN highs target ON target.location_name = cases.location_name AND target.weather_date = forecast_date
JOIN highs origin ON origin.location_name = cases.location_name AND origin.weather_date = train_end_date
GROUP BY model_name, lead_days
