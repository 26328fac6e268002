-- One request per usable entry and year with missing days before the lookback.
WITH missing AS (
    SELECT location_name, gap_start + unnest(range(day_count))::INT AS weather_date FROM (${series_gaps})
), requests AS (
    SELECT location_id, location_name, lat, lon, min(weather_date) AS start_date, max(weather_date) AS end_date,
        count(*) AS missing_days
    FROM (${shared/usable_entries}) JOIN missing USING (location_name)
    WHERE weather_date < DATE '2026-03-31' - 60
    GROUP BY location_id, location_name, lat, lon, year(weather_date)
)
FROM (${shared/with_url})
