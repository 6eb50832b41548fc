-- uses: staged_records, flat_clusters
SELECT
    optimizationid, source_hour, cluster_no, ap_count, solver_version, app_version,
    coalesce(len(solver_runtime), 0)::INT AS passes, last_runtime, dominant
FROM flat_clusters JOIN staged_records USING (row_no)
