-- The rows of `typed` with their texts lat and lon as numbers, or null where those are no valid degrees.
SELECT *,
    CASE WHEN regexp_full_match(trim(lat, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND abs(try_cast(lat AS DOUBLE)) <= 90 THEN try_cast(lat AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(trim(lon, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND abs(try_cast(lon AS DOUBLE)) <= 180 THEN try_cast(lon AS DOUBLE) END AS longitude
FROM typed
