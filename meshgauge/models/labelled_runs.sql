-- The runs that the rollout failure model trains on or, if they are new, scores.
-- uses: staged_records
SELECT
    optimizationid,
    min(source_day) >= '2025-03-03' AS is_new,
    min((topology_change_status IS DISTINCT FROM 'succeeded')::INT) AS failed
FROM staged_records JOIN change_outcomes USING (optimizationid)
WHERE source_type = 'MESH'
GROUP BY optimizationid
HAVING max(len(optimizedtopology)) > 0
