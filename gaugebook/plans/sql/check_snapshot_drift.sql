-- The latest open versions whose forecast is gone, older, or different under the same stamp.
WITH stored AS (WITH forecasts AS (FROM forecast_daily) FROM (${shared/first_versions})),
recorded AS (
    WITH forecasts AS (
        SELECT * EXCLUDE (scd_id, updated_at, valid_from, valid_to) FROM forecast_snapshot WHERE valid_to IS NULL
    )
    FROM (${shared/first_versions})
)
SELECT location_name, forecast_date,
    CASE WHEN s.created_at IS NULL THEN 'deleted'
        WHEN s.created_at < r.created_at THEN 'restored'
        WHEN s.created_at = r.created_at AND s IS DISTINCT FROM r THEN 'edited' END AS drift,
    r.created_at AS recorded_at, r.predicted_temp_max AS recorded_prediction,
    s.created_at AS stored_at, s.predicted_temp_max AS stored_prediction
FROM recorded r LEFT JOIN stored s USING (location_name, forecast_date)
WHERE drift IS NOT NULL
