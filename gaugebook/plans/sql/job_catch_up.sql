-- The forecast of each day with responses, from the observations as they stood on that day.
WITH days AS (SELECT DISTINCT run_ts::DATE AS as_of FROM api_responses),
versions AS (
    SELECT location_name, weather_date, temp_max, TIMESTAMP '-infinity' AS run_ts FROM raw_daily
    UNION ALL
    SELECT location_name, weather_date, temp_max, run_ts FROM (${payload_flatten})
), history AS (
    FROM days JOIN versions ON run_ts < as_of + 1 AND weather_date >= as_of - 60
    QUALIFY run_ts = max(run_ts) OVER (PARTITION BY as_of, location_name, weather_date)
), wanted AS (
    SELECT DISTINCT location_name, unnest((SELECT list(as_of) FROM days)) AS as_of
    FROM locations WHERE location_name IS NOT NULL
), trained AS (
    SELECT as_of, location_name, min(weather_date) AS train_start_date, max(weather_date) AS train_end_date,
        list(temp_max ORDER BY weather_date DESC, temp_max DESC) FILTER (NOT isnan(temp_max)) AS latest_first
    FROM wanted LEFT JOIN history USING (as_of, location_name)
    GROUP BY ALL
)
SELECT as_of, location_name, coalesce(train_end_date + 1, as_of) + unnest(range(7))::INT AS forecast_date,
    coalesce(list_avg(latest_first[:7]), 0) AS predicted_temp_max, 'rolling_mean_7' AS model_name,
    train_start_date, train_end_date
FROM trained
