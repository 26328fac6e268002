-- Each high with the forecast that was in force 48 hours before its day.
SELECT location_name, weather_date, high, predicted_temp_max, valid_from AS issued_at,
    predicted_temp_max - high AS forecast_error
FROM (${shared/daily_highs})
JOIN (SELECT *, forecast_date AS weather_date FROM forecast_snapshot) USING (location_name, weather_date)
WHERE isfinite(predicted_temp_max) AND valid_from <= weather_date - 2
    AND (valid_to IS NULL OR valid_to > weather_date - 2)
QUALIFY 1 = row_number() OVER (
    PARTITION BY location_name, weather_date ORDER BY valid_from DESC, predicted_temp_max DESC
)
