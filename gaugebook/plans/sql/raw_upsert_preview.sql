-- What loading the staged rows would do to each of their keys.
WITH incoming AS (${shared/usable_rows}),
sides AS (
    SELECT location_name, weather_date, is_new, max(ingested_at) AS stamp, count(*) AS row_count,
        list_sort(list(DISTINCT [nullif(v, 'NaN') FOR v IN [temp_max, temp_min, temp_mean, precip_mm]])) AS readings
    FROM (SELECT *, false AS is_new FROM raw_daily UNION ALL SELECT *, true FROM (${shared/latest_run_rows}))
    GROUP BY ALL
)
SELECT location_name, weather_date, n.stamp AS run_ts, coalesce(o.row_count, 0) AS rows_deleted,
    n.row_count AS rows_inserted,
    CASE WHEN o.row_count IS NULL THEN 'new' WHEN o.readings = n.readings THEN 'same' ELSE 'revised' END AS change_type
FROM (FROM sides WHERE is_new) n LEFT JOIN (FROM sides WHERE NOT is_new) o USING (location_name, weather_date)
