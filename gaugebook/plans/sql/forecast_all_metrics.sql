-- The rolling-mean forecast of each of the four metrics.
WITH history AS (
    SELECT location_name, weather_date, unnest(['temp_max', 'temp_min', 'temp_mean', 'precip_mm']) AS metric,
        unnest([temp_max, temp_min, temp_mean, precip_mm]) AS reading
    FROM (SELECT DISTINCT location_name FROM locations WHERE location_name IS NOT NULL)
    LEFT JOIN (FROM raw_daily WHERE weather_date >= DATE '2026-03-31' - 60) USING (location_name)
), trained AS (
    SELECT location_name, metric, coalesce(max(weather_date) + 1, DATE '2026-03-31') AS first_date,
        (list(reading ORDER BY weather_date DESC, reading DESC) FILTER (NOT isnan(reading)))[:7] AS latest
    FROM history GROUP BY ALL
)
SELECT location_name, metric, first_date + unnest(range(7))::INT AS forecast_date,
    coalesce(list_avg(latest), 0) AS prediction, coalesce(len(latest), 0)::INT AS values_used
FROM trained
