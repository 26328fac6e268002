-- The stored forecasts with the day's forecasts merged in.
WITH clock AS (SELECT DATE '2026-03-31' AS as_of),
observations AS (FROM raw_daily),
stored_forecasts AS (FROM forecast_daily)
FROM (${shared/merged_forecasts})
