-- Each distinct response with its arrays and the reason, if any, for which it is rejected.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS body FROM api_responses
), fields AS (
    SELECT *, body -> '$.daily.time' AS time_field,
        json_extract(body, ['$.daily.temperature_2m_max', '$.daily.temperature_2m_min',
                            '$.daily.temperature_2m_mean', '$.daily.precipitation_sum']) AS metric_fields
    FROM documents
), lists AS (
    SELECT *, time_field ->> '$[*]' AS day_texts,
        [CASE WHEN json_type(f) = 'ARRAY' THEN f ->> '$[*]' END FOR f IN metric_fields] AS metrics
    FROM fields
)
SELECT *, CASE
    WHEN http_status IS NULL THEN 'timeout'
    WHEN http_status >= 400 THEN 'http_error'
    WHEN location_name IS NULL THEN 'no_name'
    WHEN json_type(body) IS DISTINCT FROM 'OBJECT'
        OR json_type(body, '$.daily') NOT IN ('OBJECT', 'NULL')
        OR list_bool_or([json_type(f) NOT IN ('ARRAY', 'NULL') FOR f IN list_append(metric_fields, time_field)])
        OR list_has_any(flatten([json_type(f, '$[*]') FOR f IN metric_fields]),
                        ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'])
        OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(time_field, '$[*]'))
        THEN 'bad_json'
    WHEN list_min([len(m) FOR m IN metrics]) < len(day_texts) THEN 'short_array'
    WHEN list_bool_or([(try_cast(d AS DATE)::VARCHAR = d AND length(d) = 10) IS NOT TRUE FOR d IN day_texts])
        THEN 'bad_date'
    END AS reason
FROM lists
