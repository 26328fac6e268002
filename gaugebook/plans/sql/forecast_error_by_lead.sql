-- The issued forecasts' errors per lead time.
WITH cases AS (
    SELECT DISTINCT location_name, forecast_date AS weather_date, train_end_date, predicted_temp_max AS prediction
    FROM forecast_snapshot WHERE isfinite(predicted_temp_max) AND train_end_date IS NOT NULL
)
SELECT (weather_date - train_end_date)::INT AS lead_days, count(*) AS case_count,
    count(DISTINCT location_name) AS location_count, avg(prediction - high) AS bias,
    avg(abs(prediction - high)) AS mae, sqrt(avg((prediction - high) ^ 2)) AS rmse
FROM cases JOIN (${shared/daily_highs}) USING (location_name, weather_date)
GROUP BY ALL
