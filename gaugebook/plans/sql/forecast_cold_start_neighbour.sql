-- The nearest donor's prediction for each named entry without recent highs.
WITH predictions AS (
    SELECT location_name, list_avg(list(temp_max ORDER BY weather_date DESC, temp_max DESC)[:7]) AS prediction
    FROM raw_daily WHERE isfinite(temp_max) AND weather_date >= DATE '2026-01-30'
    GROUP BY ALL
), donors AS (
    SELECT location_id AS neighbour_id, prediction FROM locations JOIN predictions USING (location_name)
    QUALIFY count(*) OVER (PARTITION BY location_name) = 1
), closest AS (
    FROM (${shared/entry_distances}) JOIN donors USING (neighbour_id)
    WHERE distance_km <= 100
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY location_id) + 1e-6
)
SELECT location_id, location_name, neighbour_id AS donor_id, distance_km, coalesce(prediction, 0) AS predicted_temp_max
FROM (${shared/usable_entries}) LEFT JOIN closest USING (location_id)
WHERE location_name IS NOT NULL AND location_name NOT IN (SELECT location_name FROM predictions)
QUALIFY 1 = row_number() OVER (PARTITION BY location_id ORDER BY neighbour_id)
