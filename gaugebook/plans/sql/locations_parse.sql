-- The entries of the location lists, typed and marked.
WITH documents AS (
    SELECT list_id, CASE WHEN json_valid(locations_json) THEN locations_json END::JSON AS body FROM location_lists
), lists AS (
    SELECT *, (json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))) IS TRUE AS is_sound
    FROM documents
), elements AS (
    SELECT list_id, unnest(range(json_array_length(body)::INT)) + 1 AS entry_no, unnest(body -> '$[*]') AS element
    FROM lists WHERE is_sound
), typed AS (
    SELECT list_id, entry_no, element ->> 'name' AS location_name, element ->> 'lat' AS lat, element ->> 'lon' AS lon
    FROM elements
)
SELECT list_id, entry_no::INT AS entry_no, location_name, latitude, longitude,
    CASE WHEN location_name IS NULL THEN 'no_name' WHEN latitude + longitude IS NULL
        THEN 'bad_coordinate' END AS problem
FROM (${shared/with_degrees})
UNION ALL
SELECT list_id, 0, NULL, NULL, NULL, 'bad_list' FROM lists WHERE NOT is_sound
