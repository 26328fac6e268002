-- The mart as a full rebuild gives it after the staged rows are loaded.
WITH incoming AS (${shared/usable_rows}),
observations AS (${shared/upserted}),
forecasts AS (FROM forecast_daily)
SELECT * EXCLUDE (previous) FROM (${shared/mart})
