-- One version per key and start, each ending where the next begins.
SELECT * REPLACE (lead(valid_from) OVER (PARTITION BY location_name, forecast_date ORDER BY valid_from) AS valid_to)
FROM (
    FROM forecast_snapshot
    QUALIFY 1 = row_number() OVER (
        PARTITION BY location_name, forecast_date, valid_from
        ORDER BY predicted_temp_max DESC, model_name DESC, train_start_date DESC, train_end_date DESC,
            scd_id DESC, created_at DESC, updated_at DESC
    )
)
