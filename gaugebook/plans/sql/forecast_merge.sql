-- The stored forecasts with the sound staged runs merged in.
WITH stored_forecasts AS (FROM forecast_daily),
voided AS (
    SELECT run_ts FROM forecast_batches
    GROUP BY run_ts, location_name, forecast_date
    HAVING count(*) > 1 OR location_name IS NULL OR forecast_date IS NULL
), updates AS (
    SELECT * EXCLUDE (run_ts), run_ts AS created_at
    FROM forecast_batches ANTI JOIN voided USING (run_ts)
    QUALIFY run_ts = max(run_ts) OVER (PARTITION BY location_name, forecast_date)
)
FROM (${shared/updated_forecasts})
