-- The final table after each group of spellings has kept its best one per date, under the group's best name.
WITH mentions AS (
    SELECT location_name, 'entry' AS kind FROM locations
    UNION ALL SELECT location_name, 'observation' FROM raw_daily
    UNION ALL SELECT location_name, 'forecast' FROM forecast_daily
), spellings AS (
    SELECT location_name, first(location_name) OVER ranking AS kept_name, row_number() OVER ranking AS rank_no
    FROM mentions WHERE location_name IS NOT NULL GROUP BY location_name
    WINDOW ranking AS (
        PARTITION BY trim(regexp_replace(lower(nfc_normalize(location_name)), '[ \t\r\n]+', ' ', 'g'), ' ')
        ORDER BY bool_or(kind = 'entry') DESC, count_if(kind = 'observation') DESC, location_name
    )
)
SELECT kept_name AS location_name, weather_date, temp_max, temp_min, temp_mean, is_forecast, model_name,
    spellings.location_name AS former_name
FROM (${job_final_refresh}) JOIN spellings USING (location_name)
QUALIFY rank_no = min(rank_no) OVER (PARTITION BY kept_name, weather_date, is_forecast)
