-- The observations after loading the staged runs whose keys are all usable.
WITH staged AS (${stage_normalize}),
incoming AS (FROM staged WHERE run_ts NOT IN (SELECT run_ts FROM staged WHERE problem IS NOT NULL))
FROM (${shared/upserted})
