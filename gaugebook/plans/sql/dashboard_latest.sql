-- Each configured name's latest high and tomorrow's forecast on 2026-03-31.
WITH highs AS (${shared/daily_highs}),
latest AS (
    SELECT location_name, max(weather_date) AS last_date, arg_max(high, weather_date) AS high
    FROM highs WHERE weather_date <= DATE '2026-03-31' GROUP BY ALL
), tomorrow AS (
    SELECT location_name, last(predicted_temp_max ORDER BY created_at, predicted_temp_max) AS tomorrow_forecast
    FROM forecast_daily WHERE forecast_date = DATE '2026-04-01' AND isfinite(predicted_temp_max) GROUP BY ALL
)
SELECT location_name, last_date, high, (DATE '2026-03-31' - last_date)::INT AS days_behind,
    high - week_before AS week_change, tomorrow_forecast
FROM (SELECT DISTINCT location_name FROM locations WHERE location_name IS NOT NULL)
LEFT JOIN latest USING (location_name)
LEFT JOIN (SELECT location_name, weather_date + 7 AS last_date, high AS week_before FROM highs)
    USING (location_name, last_date)
LEFT JOIN tomorrow USING (location_name)
