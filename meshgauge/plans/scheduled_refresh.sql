-- uses: loadable_records
WITH enlarged AS (
    FROM staged_runs
    UNION ALL BY NAME
    SELECT * EXCLUDE (slot) FROM loadable_records
)
SELECT * FROM (WITH staged_runs AS (FROM enlarged) FROM ${refreshed_hours})
