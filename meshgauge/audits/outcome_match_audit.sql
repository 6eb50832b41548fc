-- uses: staged_records
SELECT
    *,
    count(*) OVER (PARTITION BY optimizationid, dt) > 1 AS conflicting,
    CASE
        WHEN NOT EXISTS (FROM staged_runs WHERE id = optimizationid) THEN 'unknown_run'
        WHEN EXISTS (
            FROM staged_runs WHERE id = optimizationid AND contains(createdat[1:13], dt::VARCHAR)
        ) THEN 'same_day'
        ELSE 'other_day'
    END AS match_kind
FROM (
    SELECT
        optimizationid,
        dt,
        if(topology_change_status = 'succeeded', 'succeeded', 'failed') AS cc_status,
        count(*) AS reports
    FROM change_outcomes
    WHERE source_type = 'MESH'
    GROUP BY ALL
)
