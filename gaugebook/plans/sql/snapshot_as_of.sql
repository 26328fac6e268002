-- The forecasts that were valid at noon on 2026-03-24.
SELECT location_name, forecast_date, predicted_temp_max, model_name, train_start_date, train_end_date, created_at
FROM forecast_snapshot
WHERE valid_from <= TIMESTAMP '2026-03-24 12:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-03-24 12:00:00')
QUALIFY 1 = row_number() OVER (
    PARTITION BY location_name, forecast_date
    ORDER BY valid_from DESC, predicted_temp_max DESC, model_name DESC, train_start_date DESC, train_end_date DESC,
        created_at DESC
)
