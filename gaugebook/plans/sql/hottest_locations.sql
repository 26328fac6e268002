-- The ten hottest locations of every day.
SELECT weather_date, row_number() OVER (PARTITION BY weather_date ORDER BY high DESC, location_name)::INT AS rank_no,
    location_name, high
FROM (${shared/daily_highs})
QUALIFY rank_no <= 10
