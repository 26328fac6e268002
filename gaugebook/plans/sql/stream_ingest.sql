-- The observations after loading every good response.
WITH incoming AS (${payload_flatten})
FROM (${shared/upserted})
