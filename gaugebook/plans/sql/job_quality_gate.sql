-- The results of the mart's five data tests.
WITH counts AS (
    SELECT count(*) - count(location_name) AS not_null_location_name,
        count(*) - count(observation_date) AS not_null_observation_date,
        count(*) - count(is_forecast) AS not_null_is_forecast,
        count(*) - count(temp_max) AS not_null_temp_max,
        count(*) FILTER (abs(temp_max_pct_change_vs_prior_day) > 150) AS pct_change_within_bounds
    FROM (${shared/stored_mart})
)
SELECT check_name, failures, failures = 0 AS passed, sum(failures) OVER () = 0 AS snapshot_allowed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE failures)
