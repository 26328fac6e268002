-- The stored version history, brought up to date with `forecasts`.
WITH added AS (
    SELECT * FROM (${shared/first_versions}) v
    WHERE NOT EXISTS (
        FROM forecast_snapshot s
        WHERE s.location_name = v.location_name AND s.forecast_date = v.forecast_date
            AND s.valid_to IS NULL AND s.valid_from >= v.created_at
    )
)
SELECT s.* REPLACE (coalesce(s.valid_to, added.created_at) AS valid_to)
FROM forecast_snapshot s LEFT JOIN added USING (location_name, forecast_date)
UNION ALL
FROM added
