-- The stored observations after deleting the keys of `incoming` and inserting its rows.
SELECT * FROM raw_daily ANTI JOIN incoming USING (location_name, weather_date)
UNION ALL (${shared/latest_run_rows})
