-- One open version for each key of `forecasts`.
SELECT md5(location_name || '|' || forecast_date || '|' || strftime(created_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
    *, created_at AS updated_at, created_at AS valid_from, NULL::TIMESTAMP AS valid_to
FROM forecasts
QUALIFY 1 = row_number() OVER (
    PARTITION BY location_name, forecast_date
    ORDER BY created_at DESC, predicted_temp_max DESC, model_name DESC, train_start_date DESC, train_end_date DESC
)
