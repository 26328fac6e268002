-- The configured entries with valid coordinates.
WITH typed AS (FROM locations)
SELECT * FROM (${shared/with_degrees})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
