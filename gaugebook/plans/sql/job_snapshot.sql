-- The version history, brought up to date with the stored forecasts.
WITH forecasts AS (FROM forecast_daily)
FROM (${shared/updated_snapshot})
