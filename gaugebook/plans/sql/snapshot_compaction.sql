-- The unbroken stretches of time in which a key held one prediction. A stretch starts where no earlier version reaches.
WITH spans AS (
    SELECT (location_name, forecast_date, predicted_temp_max, model_name) AS held, *,
        coalesce(valid_to, 'infinity') AS ends
    FROM forecast_snapshot WHERE valid_to IS NULL OR valid_to > valid_from
), starts AS (
    SELECT DISTINCT held, valid_from AS stretch_from FROM spans s
    WHERE NOT EXISTS (FROM spans e WHERE e.held = s.held AND e.valid_from < s.valid_from AND e.ends >= s.valid_from)
)
SELECT location_name, forecast_date, predicted_temp_max, model_name, stretch_from AS valid_from,
    nullif(max(ends), 'infinity') AS valid_to, count(*) AS version_count
FROM spans ASOF JOIN starts ON spans.held = starts.held AND spans.valid_from >= stretch_from
GROUP BY ALL
