-- `stored_forecasts` with the day's rolling-mean forecasts merged in.
WITH updates AS (
    SELECT location_name, first_date + unnest(range(7))::INT AS forecast_date,
        coalesce(list_avg(last_values), 0) AS predicted_temp_max, 'rolling_mean_7' AS model_name,
        train_start_date, train_end_date, (SELECT as_of FROM clock) + INTERVAL 12 HOUR AS created_at
    FROM (${shared/training})
)
FROM (${shared/updated_forecasts})
