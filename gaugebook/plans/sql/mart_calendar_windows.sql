-- The average and change of the highs over calendar days.
WITH highs AS (${shared/daily_highs})
SELECT h.*, count(*) OVER last_week::INT AS days_in_window, avg(h.high) OVER last_week AS avg_7_days,
    h.high - p.high AS change_degrees,
    CASE WHEN abs(p.high) > 1e-9 THEN (h.high - p.high) / p.high * 100 END AS change_pct
FROM highs h LEFT JOIN highs p ON p.location_name = h.location_name AND p.weather_date = h.weather_date - 1
WINDOW last_week AS (PARTITION BY h.location_name ORDER BY h.weather_date RANGE INTERVAL 6 DAY PRECEDING)
