-- Everything that each usable entry reaches by hops of at most 10 km.
WITH RECURSIVE links AS (FROM (${shared/entry_distances}) WHERE distance_km <= 10),
reached AS (
    SELECT location_id, location_id AS other_id FROM (${shared/usable_entries})
    UNION
    SELECT reached.location_id, neighbour_id FROM reached JOIN links ON links.location_id = other_id
)
SELECT location_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
