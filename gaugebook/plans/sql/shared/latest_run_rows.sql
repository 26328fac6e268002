-- Of the rows of `incoming`, those of each key's latest run, as observations.
SELECT location_name, latitude, longitude, weather_date, temp_max, temp_min, temp_mean, precip_mm,
    run_ts AS ingested_at
FROM incoming
QUALIFY run_ts = max(run_ts) OVER (PARTITION BY location_name, weather_date)
