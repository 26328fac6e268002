-- The highs that beat all earlier ones of their calendar month.
WITH compared AS (
    SELECT *, min({'depth': -high, 'day': weather_date}) OVER earlier AS record,
        min(weather_date) OVER earlier AS first_date
    FROM (${shared/daily_highs})
    WINDOW earlier AS (
        PARTITION BY location_name, month(weather_date) ORDER BY weather_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT location_name, weather_date, high, -record.depth AS previous_record, record.day AS previous_date
FROM compared WHERE high > previous_record AND year(first_date) < year(weather_date)
