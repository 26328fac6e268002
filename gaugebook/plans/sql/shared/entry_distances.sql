-- The haversine distance of the usable entries that lie within a degree of latitude (111 km) of each other.
WITH entries AS (${shared/usable_entries})
SELECT a.location_id, b.location_id AS neighbour_id,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) AS distance_km
FROM entries a
JOIN entries b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1 AND a.location_id <> b.location_id
