-- The latest forecast with the 10th and 90th percentile of its past errors added.
WITH origins AS (SELECT * EXCLUDE (recent), list_avg(recent[:7]) AS prediction FROM (${shared/origins})),
leads AS (
    SELECT o.location_name, max(o.weather_date) + lead_days AS forecast_date,
        arg_max(o.prediction, o.weather_date) AS predicted_temp_max, count(t.high) AS error_count,
        list_sort(list(t.high - o.prediction)) AS errors
    FROM (SELECT *, unnest(range(1, 8))::INT AS lead_days FROM origins) o
    LEFT JOIN origins t ON t.location_name = o.location_name AND t.weather_date = o.weather_date + lead_days
    GROUP BY o.location_name, lead_days
)
SELECT * EXCLUDE (errors),
    CASE WHEN error_count >= 20 THEN predicted_temp_max + errors[(error_count + 9) // 10] END AS lower_bound,
    CASE WHEN error_count >= 20 THEN predicted_temp_max + errors[(9 * error_count + 9) // 10] END AS upper_bound
FROM leads
