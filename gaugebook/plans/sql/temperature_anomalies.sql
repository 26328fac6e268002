-- Every high against the location's highs of the same calendar month.
SELECT *, avg(high) OVER season AS normal_high, high - normal_high AS anomaly,
    CASE WHEN stddev_samp(high) OVER season > 1e-9 THEN anomaly / stddev_samp(high) OVER season END AS z_score
FROM (${shared/daily_highs})
WINDOW season AS (PARTITION BY location_name, month(weather_date))
