-- The mart rows that change by more than 150 percent.
SELECT location_name, is_forecast, observation_date, temp_max, previous AS previous_temp_max,
    temp_max_pct_change_vs_prior_day AS pct_change
FROM (${shared/stored_mart})
WHERE abs(pct_change) > 150
