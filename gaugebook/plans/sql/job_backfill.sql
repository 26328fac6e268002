-- The archive's rows for old missing days, and each day that stays missing with the reason.
WITH missing AS (
    SELECT location_name, gap_start + unnest(range(day_count))::INT AS weather_date FROM (${series_gaps})
), asked AS (
    SELECT *, weather_date < DATE '2026-03-31' - 60 AS is_old, coalesce(failed_calls, 0) >= 3 AS fails
    FROM missing
    LEFT JOIN (${shared/usable_entries}) USING (location_name)
    LEFT JOIN archive_outages USING (location_id)
), added AS (
    SELECT location_name, latitude, longitude, weather_date,
        CASE WHEN isfinite(temp_max) THEN temp_max END AS temp_max,
        CASE WHEN isfinite(temp_min) THEN temp_min END AS temp_min,
        CASE WHEN isfinite(temp_mean) THEN temp_mean END AS temp_mean,
        CASE WHEN isfinite(precip_mm) THEN precip_mm END AS precip_mm,
        TIMESTAMP '2026-03-31 12:00' AS ingested_at, 'loaded' AS outcome
    FROM asked JOIN service_archive USING (location_id, weather_date)
    WHERE is_old AND NOT fails
)
FROM added
UNION ALL BY NAME
SELECT location_name, weather_date,
    CASE WHEN count(location_id) = 0 THEN 'no_entry' WHEN NOT bool_or(is_old) THEN 'in_lookback'
        WHEN bool_or(fails) THEN 'failed' ELSE 'not_served' END AS outcome
FROM asked ANTI JOIN added USING (location_name, weather_date)
GROUP BY location_name, weather_date
