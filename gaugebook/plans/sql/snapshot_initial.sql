-- The first version of every stored forecast key.
WITH forecasts AS (FROM forecast_daily)
FROM (${shared/first_versions})
