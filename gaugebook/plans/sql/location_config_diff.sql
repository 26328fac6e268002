-- The current and the proposed entries of each name.
WITH sides AS (
    SELECT location_name, [latitude, longitude] AS place, false AS is_proposed FROM (${shared/usable_entries})
    UNION ALL
    SELECT location_name, [latitude, longitude], true FROM (${locations_parse}) WHERE problem IS NULL
)
SELECT location_name, count(*) FILTER (NOT is_proposed) AS current_entries,
    count(*) FILTER (is_proposed) AS proposed_entries,
    CASE WHEN current_entries = 0 THEN 'added' WHEN proposed_entries = 0 THEN 'removed'
        WHEN list_sort(list(DISTINCT place) FILTER (is_proposed))
            = list_sort(list(DISTINCT place) FILTER (NOT is_proposed))
        THEN 'same' ELSE 'moved' END AS change_type
FROM sides WHERE location_name IS NOT NULL GROUP BY location_name
