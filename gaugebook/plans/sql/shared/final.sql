-- `observations` and `forecasts` in one shape.
SELECT location_name, weather_date, nullif(temp_max, 'NaN') AS temp_max, nullif(temp_min, 'NaN') AS temp_min,
    nullif(temp_mean, 'NaN') AS temp_mean, false AS is_forecast, NULL::VARCHAR AS model_name
FROM observations
UNION ALL
SELECT location_name, forecast_date, nullif(predicted_temp_max, 'NaN'), NULL, NULL, true, model_name
FROM forecasts
