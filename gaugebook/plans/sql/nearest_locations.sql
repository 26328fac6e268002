-- Each usable entry's three nearest others within 50 km.
SELECT location_id,
    row_number() OVER (PARTITION BY location_id ORDER BY round(distance_km, 6), neighbour_id)::INT AS rank_no,
    neighbour_id, distance_km
FROM (${shared/entry_distances})
WHERE distance_km <= 50
QUALIFY rank_no <= 3
