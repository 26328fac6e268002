-- The day's request of each usable entry.
WITH requests AS (
    SELECT location_id, location_name, lat, lon, DATE '2026-03-31' - 60 AS start_date, DATE '2026-03-31' AS end_date
    FROM (${shared/usable_entries})
)
FROM (${shared/with_url})
