-- The highs, with holes of up to seven days filled by straight lines.
WITH spans AS (
    SELECT *, lead(weather_date) OVER series - weather_date AS span, lead(high) OVER series AS next_high
    FROM (${shared/daily_highs})
    WINDOW series AS (PARTITION BY location_name ORDER BY weather_date)
)
SELECT location_name, weather_date, high, false AS is_filled FROM spans
UNION ALL
SELECT location_name, weather_date + step, high + (next_high - high) * step / span, true
FROM (SELECT *, unnest(range(1, span))::INT AS step FROM spans WHERE span <= 8)
