-- The forecast keys with a broken version history.
WITH chained AS (
    SELECT *, lag(coalesce(valid_to, 'infinity')) OVER (
        PARTITION BY location_name, forecast_date ORDER BY valid_from, valid_to NULLS LAST
    ) AS previous_end
    FROM forecast_snapshot
)
SELECT location_name, forecast_date, count(*) AS version_count, count(*) - count(valid_to) AS open_versions,
    count(*) FILTER (valid_to <= valid_from) AS empty_versions,
    count(*) FILTER (previous_end > valid_from) AS overlap_count,
    count(*) FILTER (previous_end < valid_from) AS hole_count
FROM chained
GROUP BY ALL HAVING open_versions <> 1 OR empty_versions + overlap_count + hole_count > 0
