-- The staged rows, typed and marked.
SELECT run_ts, location_name, nullif(latitude, 'NaN') AS latitude, nullif(longitude, 'NaN') AS longitude,
    CASE WHEN regexp_matches(date_text, '^\d{4}-\d\d-\d\d') THEN try_cast(date_text[:10] AS DATE) END AS weather_date,
    nullif(temp_max, 'NaN') AS temp_max, nullif(temp_min, 'NaN') AS temp_min,
    nullif(temp_mean, 'NaN') AS temp_mean, nullif(precip_mm, 'NaN') AS precip_mm,
    CASE WHEN location_name IS NULL THEN 'no_name' WHEN weather_date IS NULL THEN 'bad_date' END AS problem
FROM raw_batches
