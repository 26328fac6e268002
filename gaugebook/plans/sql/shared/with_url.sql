-- The rows of `requests` with the address that asks for their days.
SELECT * EXCLUDE (lat, lon),
    'https://service.example/v1/forecast?latitude=' || replace(trim(lat, ' '), '+', '%2B')
    || '&longitude=' || replace(trim(lon, ' '), '+', '%2B') || '&start_date=' || start_date || '&end_date=' || end_date
    || '&daily=temperature_2m_max&daily=temperature_2m_min&daily=temperature_2m_mean&daily=precipitation_sum'
    || '&timezone=UTC' AS url
FROM requests
