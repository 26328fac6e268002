-- The mart of `observations` and `forecasts`, with each row's previous high.
SELECT * RENAME (weather_date AS observation_date),
    avg(temp_max) OVER (series ROWS 6 PRECEDING) AS temp_max_7d_moving_avg,
    lag(temp_max) OVER series AS previous,
    CASE WHEN abs(previous) > 1e-9 THEN (temp_max - previous) / previous * 100 END AS temp_max_pct_change_vs_prior_day
FROM (${shared/final})
WINDOW series AS (
    PARTITION BY location_name, is_forecast
    ORDER BY weather_date, temp_max NULLS FIRST, temp_min NULLS FIRST, temp_mean NULLS FIRST, model_name NULLS FIRST
)
