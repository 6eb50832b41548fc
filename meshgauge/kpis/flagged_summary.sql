-- The core summary with its rollout flags set from outcomes of any date.
-- uses: core_summary
SELECT summary.* REPLACE (
    coalesce(verdict.applied, false)::INT AS topology_change_succeeded,
    coalesce(NOT verdict.applied, false)::INT AS topology_change_failed
)
FROM core_summary summary
LEFT JOIN (
    SELECT
        optimizationid, dt, bool_or(topology_change_status IS NOT DISTINCT FROM 'succeeded') AS applied
    FROM change_outcomes
    WHERE source_type = 'MESH'
    GROUP BY ALL
) verdict
    ON verdict.optimizationid = summary.optimizationid AND contains(timewindow, dt::VARCHAR)
