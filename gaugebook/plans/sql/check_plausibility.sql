-- Impossible observations per location and rule.
WITH readings AS (
    SELECT location_name, weather_date, nullif(temp_max, 'NaN') AS high, nullif(temp_min, 'NaN') AS low,
        nullif(temp_mean, 'NaN') AS mean, precip_mm
    FROM raw_daily
), verdicts AS (
    SELECT location_name, weather_date, low > high AS min_above_max, mean > high OR mean < low AS mean_outside,
        list_bool_or([t NOT BETWEEN -90 AND 60 FOR t IN [high, low, mean]]) AS temperature_range,
        precip_mm < 0 AS negative_rain
    FROM readings
)
SELECT location_name, rule_name, count(*) AS failures, min(weather_date) AS first_failure,
    max(weather_date) AS last_failure
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (location_name, weather_date)) INTO NAME rule_name VALUE is_broken)
WHERE is_broken
GROUP BY ALL
