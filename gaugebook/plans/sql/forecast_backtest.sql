-- The errors of the rolling mean and of persistence, per location and lead.
WITH origins AS (SELECT * EXCLUDE (recent), list_avg(recent[:7]) AS prediction FROM (${shared/origins}))
SELECT o.location_name, lead_days, count(*) AS case_count, avg(o.prediction - t.high) AS bias,
    avg(abs(o.prediction - t.high)) AS mae, avg(abs(o.high - t.high)) AS persistence_mae
FROM (SELECT *, unnest(range(1, 8))::INT AS lead_days FROM origins) o
JOIN origins t ON t.location_name = o.location_name AND t.weather_date = o.weather_date + lead_days
GROUP BY ALL
