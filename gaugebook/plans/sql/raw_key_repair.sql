-- The newest observation of each key.
SELECT *, count(*) OVER (PARTITION BY location_name, weather_date) - 1 AS rows_removed
FROM (
    SELECT location_name, nullif(latitude, 'NaN') AS latitude, nullif(longitude, 'NaN') AS longitude, weather_date,
        nullif(temp_max, 'NaN') AS temp_max, nullif(temp_min, 'NaN') AS temp_min,
        nullif(temp_mean, 'NaN') AS temp_mean, nullif(precip_mm, 'NaN') AS precip_mm, ingested_at
    FROM raw_daily
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY location_name, weather_date
    ORDER BY ingested_at DESC, temp_max DESC, temp_min DESC, temp_mean DESC, precip_mm DESC, latitude DESC,
        longitude DESC
)
