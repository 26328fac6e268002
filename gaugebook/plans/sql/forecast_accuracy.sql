-- The stored forecasts' errors per location and model.
WITH cases AS (
    SELECT DISTINCT location_name, forecast_date AS weather_date, coalesce(model_name, 'unknown') AS model_name,
        predicted_temp_max AS prediction
    FROM forecast_daily WHERE isfinite(predicted_temp_max)
)
SELECT location_name, model_name, count(*) AS case_count, avg(prediction - high) AS bias,
    avg(abs(prediction - high)) AS mae, sqrt(avg((prediction - high) ^ 2)) AS rmse
FROM cases JOIN (${shared/daily_highs}) USING (location_name, weather_date)
GROUP BY ALL
