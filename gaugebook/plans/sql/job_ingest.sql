-- The observations after loading the runs without a bad response.
WITH incoming AS (${shared/whole_run_rows})
FROM (${shared/upserted})
