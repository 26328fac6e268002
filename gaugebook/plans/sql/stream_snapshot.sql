-- One version per forecast key and run.
SELECT * EXCLUDE (run_ts), run_ts AS valid_from,
    lead(run_ts) OVER (PARTITION BY location_name, forecast_date ORDER BY run_ts) AS valid_to
FROM (
    FROM forecast_batches WHERE location_name IS NOT NULL AND forecast_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY location_name, forecast_date, run_ts
        ORDER BY predicted_temp_max DESC, model_name DESC, train_start_date DESC, train_end_date DESC
    )
)
