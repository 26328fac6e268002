-- The final table of a store that starts empty on 2026-04-03.
WITH clock AS (SELECT DATE '2026-04-03' AS as_of),
incoming AS (${shared/whole_run_rows}),
observations AS (${shared/latest_run_rows}),
stored_forecasts AS (FROM forecast_daily WHERE false),
forecasts AS (${shared/merged_forecasts})
FROM (${shared/final})
