-- The run attributes of each numbered row.
-- uses: staged_records, flat_clusters
SELECT
    row_no, optimizationid, node_count, timewindow, status, optimizationtype, partnerid, dfsstate,
    regulatory_domain, triggers, solver_version, app_version,
    coalesce(seconds, 0) AS solver_runtime, optimizer_e2e_runtime, source_hour
FROM staged_records
LEFT JOIN (
    SELECT
        row_no,
        max(solver_version) FILTER (dominant) AS solver_version,
        max(app_version) FILTER (dominant) AS app_version,
        sum(last_runtime ORDER BY cluster_no) AS seconds
    FROM flat_clusters
    GROUP BY row_no
) USING (row_no)
