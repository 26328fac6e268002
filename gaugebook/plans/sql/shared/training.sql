-- What each configured name's forecast rests on, given `observations` and the as_of of `clock`.
WITH history AS (FROM observations WHERE weather_date >= (SELECT as_of FROM clock) - 60)
SELECT location_name, count(weather_date) AS history_rows,
    min(weather_date) AS train_start_date, max(weather_date) AS train_end_date,
    coalesce(list_reverse(
        (list(temp_max ORDER BY weather_date DESC, temp_max DESC) FILTER (NOT isnan(temp_max)))[:7]
    ), []) AS last_values,
    coalesce(max(weather_date) + 1, (SELECT as_of FROM clock)) AS first_date
FROM (SELECT DISTINCT location_name FROM locations WHERE location_name IS NOT NULL)
LEFT JOIN history USING (location_name)
GROUP BY location_name
