-- uses: loadable_records
WITH enlarged AS (FROM staged_runs UNION ALL BY NAME SELECT * EXCLUDE (slot) FROM loadable_records),
retained AS (FROM enlarged WHERE year || month || day >= '20250227'),
empty_log AS (FROM finished_hours WHERE false)
SELECT 'prod' AS environment, *
FROM (WITH staged_runs AS (FROM enlarged) FROM ${environment_totals})
UNION ALL
SELECT 'dev', *
FROM (
    WITH staged_runs AS (FROM retained), finished_hours AS (FROM empty_log) FROM ${environment_totals}
)
WHERE dimension IN ('partnerid', 'regulatory_domain', 'trigger_type')
