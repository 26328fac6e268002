-- The mart of the stored tables.
WITH observations AS (FROM raw_daily), forecasts AS (FROM forecast_daily)
FROM (${shared/mart})
