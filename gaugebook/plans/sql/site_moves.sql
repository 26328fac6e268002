-- Places that begin after all earlier ones of their name have ended, at least 100 metres from the last of those.
WITH spans AS (
    SELECT location_name, latitude, longitude, min(weather_date) AS move_date, max(weather_date) AS last_date
    FROM raw_daily WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL
    HAVING 10 * count(*) > last_date - move_date
), moves AS (
    SELECT location_name, later.move_date, earlier.latitude AS old_latitude, earlier.longitude AS old_longitude,
        later.latitude, later.longitude
    FROM (FROM spans QUALIFY count(*) OVER (PARTITION BY location_name, move_date) = 1) later
    JOIN spans earlier USING (location_name)
    WHERE earlier.move_date < later.move_date
    QUALIFY earlier.last_date < later.move_date AND 1 = row_number() OVER (
        PARTITION BY location_name, later.move_date
        ORDER BY earlier.last_date DESC, earlier.latitude DESC, earlier.longitude DESC
    )
)
SELECT *,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(latitude - old_latitude) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(old_latitude)) * sin(radians(longitude - old_longitude) / 2) ^ 2
    ))) AS distance_km
FROM moves
WHERE distance_km >= 0.1
