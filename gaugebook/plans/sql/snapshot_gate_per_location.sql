-- The version history, brought up to date for the names that pass the data tests.
WITH failing AS (
    FROM (${shared/stored_mart})
    WHERE temp_max IS NULL OR abs(temp_max_pct_change_vs_prior_day) > 150
), forecasts AS (FROM forecast_daily ANTI JOIN failing USING (location_name))
FROM (${shared/updated_snapshot})
