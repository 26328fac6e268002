-- Exponential smoothing with a damped trend. A state is the list [level, trend].
WITH series AS (
    SELECT location_name, max(weather_date) AS last_date,
        list_reduce(list([high, 0] ORDER BY weather_date), lambda s, y: [
            0.5 * y[1] + 0.5 * (s[1] + 0.8 * s[2]),
            0.1 * (0.5 * y[1] + 0.5 * (s[1] + 0.8 * s[2]) - s[1]) + 0.72 * s[2]
        ]) AS state
    FROM (${shared/daily_highs})
    GROUP BY location_name
)
SELECT location_name, last_date + h AS forecast_date, state[1] + state[2] * 4 * (1 - 0.8 ^ h) AS predicted_temp_max
FROM (SELECT *, unnest(range(1, 8))::INT AS h FROM series)
