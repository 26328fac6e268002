-- Each high with the highs of the 60 days up to it, latest first.
SELECT *, list(high) OVER (
    PARTITION BY location_name ORDER BY weather_date DESC RANGE BETWEEN CURRENT ROW AND INTERVAL 60 DAY FOLLOWING
) AS recent
FROM (${shared/daily_highs})
