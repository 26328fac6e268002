-- The streamed days that change by more than 150 percent from the streamed day before.
SELECT *, lag(temp_max) OVER (PARTITION BY location_name ORDER BY weather_date) AS previous_temp_max,
    CASE WHEN abs(previous_temp_max) > 1e-9
        THEN (temp_max - previous_temp_max) / previous_temp_max * 100 END AS pct_change
FROM (${shared/day_values})
QUALIFY abs(pct_change) > 150
