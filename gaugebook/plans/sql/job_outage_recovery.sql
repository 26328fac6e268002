-- The version history after each missed day's forecasts were merged and snapshotted in turn.
WITH issued AS (SELECT *, as_of + INTERVAL 12 HOUR AS created_at FROM (${job_catch_up})),
sources AS (
    -- The row of each key that each day's snapshot sees.
    SELECT DISTINCT * EXCLUDE (day, as_of)
    FROM (SELECT DISTINCT run_ts::DATE AS day FROM api_responses)
    JOIN (FROM forecast_daily UNION ALL BY NAME FROM issued) ON coalesce(as_of <= day, true)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY day, location_name, forecast_date
        ORDER BY as_of DESC, created_at DESC, predicted_temp_max DESC, model_name DESC, train_start_date DESC,
            train_end_date DESC
    )
), added AS (
    SELECT md5(location_name || '|' || forecast_date || '|' || strftime(created_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
        *, created_at AS updated_at, created_at AS valid_from,
        lead(created_at) OVER (PARTITION BY location_name, forecast_date ORDER BY created_at) AS valid_to
    FROM sources v
    WHERE NOT EXISTS (
        FROM forecast_snapshot s
        WHERE s.location_name = v.location_name AND s.forecast_date = v.forecast_date
            AND s.valid_to IS NULL AND s.valid_from >= v.created_at
    )
), closings AS (SELECT location_name, forecast_date, min(created_at) AS closed_at FROM added GROUP BY ALL)
SELECT s.* REPLACE (coalesce(s.valid_to, closed_at) AS valid_to)
FROM forecast_snapshot s LEFT JOIN closings USING (location_name, forecast_date)
UNION ALL
FROM added
