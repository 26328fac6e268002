-- The mart after the load and the forecast of 2026-04-03.
WITH clock AS (SELECT DATE '2026-04-03' AS as_of),
observations AS (${job_ingest}),
stored_forecasts AS (FROM forecast_daily),
forecasts AS (${shared/merged_forecasts})
SELECT * EXCLUDE (previous) FROM (${shared/mart})
