-- The distinct responses per minute.
SELECT date_trunc('minute', fetched_at) AS minute_start, count(*) AS call_count,
    count(*) - count(http_status) AS timeouts,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status >= 400 AND http_status <> 429) AS other_errors,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    max(epoch_us(fetched_at) - epoch_us(run_ts)) / 1e6 AS longest_delay_seconds
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY ALL
