-- The daily rows of the fetch runs that have no bad response.
SELECT * FROM (${payload_flatten})
WHERE run_ts NOT IN (SELECT run_ts FROM (${payload_rejects}))
