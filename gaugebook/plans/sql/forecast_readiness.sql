-- What each configured name's forecast would rest on.
WITH clock AS (SELECT DATE '2026-03-31' AS as_of), observations AS (FROM raw_daily)
SELECT * EXCLUDE (first_date), CASE
    WHEN history_rows = 0 THEN 'no_history'
    WHEN len(last_values) = 0 THEN 'no_values'
    WHEN train_end_date < (SELECT as_of FROM clock) THEN 'stale'
    WHEN len(last_values) < 7 THEN 'short'
    ELSE 'ready' END AS readiness
FROM (${shared/training})
