-- Each streamed name's rolling-mean forecast from its latest date.
WITH series AS (
    SELECT location_name, train_end_date,
        (list(temp_max ORDER BY weather_date DESC) FILTER (temp_max IS NOT NULL))[:7] AS latest
    FROM (SELECT *, max(weather_date) OVER (PARTITION BY location_name) AS train_end_date FROM (${shared/day_values}))
    WHERE weather_date >= train_end_date - 60
    GROUP BY ALL
)
SELECT location_name, train_end_date + unnest(range(1, 8))::INT AS forecast_date,
    coalesce(list_avg(latest), 0) AS predicted_temp_max, coalesce(len(latest), 0)::INT AS values_used, train_end_date
FROM series
