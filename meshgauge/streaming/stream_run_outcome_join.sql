-- uses: staged_records
SELECT
    id AS optimizationid,
    created_at,
    count(DISTINCT reported_at) AS attempts,
    min(reported_at) AS first_reported_at,
    if(attempts = 0, 'none', if(bool_or(topology_change_status = 'succeeded'), 'succeeded', 'failed'))
        AS verdict
FROM staged_records
LEFT JOIN change_outcomes answer
    ON answer.optimizationid = id AND source_type = 'MESH'
    AND reported_at BETWEEN created_at AND created_at + INTERVAL 6 HOUR
WHERE id IS NOT NULL AND created_at IS NOT NULL AND len(optimizedtopology) > 0
GROUP BY id, created_at
