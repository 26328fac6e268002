-- The staged rows that have a key.
SELECT * FROM (${stage_normalize})
WHERE problem IS NULL
