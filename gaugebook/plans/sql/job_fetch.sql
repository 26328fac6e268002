-- Each usable entry's first successful call, or else its third.
WITH recorded AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY run_ts, response_id) AS attempts
    FROM (SELECT DISTINCT * FROM api_responses WHERE run_ts::DATE = DATE '2026-04-03')
), calls AS (
    SELECT location_id, location_name, unnest([1, 2, 3]) AS attempts FROM (${shared/usable_entries})
)
SELECT location_id, calls.location_name, calls.attempts, (http_status < 400) IS TRUE AS succeeded,
    response_id, http_status, payload
FROM calls LEFT JOIN recorded USING (location_id, attempts)
WHERE succeeded OR calls.attempts = 3
QUALIFY 1 = row_number() OVER (PARTITION BY location_id ORDER BY calls.attempts)
