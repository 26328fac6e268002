-- The responses that would fail a load.
SELECT response_id, location_id, run_ts, reason
FROM (${shared/decoded_responses})
WHERE reason IS NOT NULL
