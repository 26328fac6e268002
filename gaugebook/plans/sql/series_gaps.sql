-- Runs of expected dates without any row.
WITH expected AS (
    SELECT location_name, unnest(generate_series(
        min(weather_date),
        CASE WHEN location_name IN (SELECT location_name FROM locations) THEN DATE '2026-03-31'
            ELSE max(weather_date) END,
        INTERVAL 1 DAY
    ))::DATE AS weather_date
    FROM raw_daily WHERE weather_date <= DATE '2026-03-31'
    GROUP BY location_name
), missing AS (
    SELECT *, weather_date - row_number() OVER (PARTITION BY location_name ORDER BY weather_date)::INT AS run
    FROM expected ANTI JOIN raw_daily USING (location_name, weather_date)
)
SELECT location_name, min(weather_date) AS gap_start, max(weather_date) AS gap_end, count(*)::INT AS day_count,
    min(weather_date) < DATE '2026-03-31' - 60 AS needs_backfill
FROM missing GROUP BY location_name, run
