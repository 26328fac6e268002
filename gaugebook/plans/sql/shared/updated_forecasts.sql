-- `stored_forecasts` with each row of `updates` written over all rows of its key, or added.
SELECT * FROM stored_forecasts ANTI JOIN updates USING (location_name, forecast_date)
UNION ALL
SELECT updates.* FROM updates LEFT JOIN stored_forecasts USING (location_name, forecast_date)
