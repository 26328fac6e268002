-- The mart of the stored tables.
SELECT * EXCLUDE (previous) FROM (${shared/stored_mart})
