SELECT DISTINCT id AS optimizationid, locationid, createdat, status FROM staged_runs WHERE id IS NOT NULL
