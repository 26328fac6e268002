-- One row per day of each good response.
SELECT response_id, day_no, run_ts, location_name, latitude, longitude,
    try_cast(day_texts[day_no] AS DATE) AS weather_date,
    metrics[1][day_no]::DOUBLE AS temp_max, metrics[2][day_no]::DOUBLE AS temp_min,
    metrics[3][day_no]::DOUBLE AS temp_mean, metrics[4][day_no]::DOUBLE AS precip_mm
FROM (
    SELECT *, generate_subscripts(day_texts, 1)::INT AS day_no
    FROM (${shared/decoded_responses})
    WHERE reason IS NULL
)
