-- Seven rolling means, each fed back into the next.
WITH RECURSIVE clock AS (SELECT DATE '2026-03-31' AS as_of), observations AS (FROM raw_daily),
steps AS (
    SELECT location_name, 0 AS step_no, first_date, list_reverse(last_values) AS latest_first
    FROM (${shared/training})
    UNION ALL
    SELECT location_name, step_no + 1, first_date, list_prepend(coalesce(list_avg(latest_first[:7]), 0), latest_first)
    FROM steps WHERE step_no < 7
)
SELECT location_name, step_no, first_date + step_no - 1 AS forecast_date, latest_first[1] AS predicted_temp_max
FROM steps WHERE step_no > 0
