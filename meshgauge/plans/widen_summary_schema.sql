-- uses: flagged_summary, pending_hours, flat_pairs, numbered_runs
WITH widths AS (
    SELECT run.* EXCLUDE (row_no), count(*) FILTER (now.channelwidth <> planned.channelwidth) AS changes
    FROM numbered_runs run JOIN flat_pairs USING (row_no)
    GROUP BY ALL
)
SELECT s.*, CASE WHEN hours.pending THEN w.changes END AS widthchanges
FROM flagged_summary s
JOIN pending_hours hours ON hours.source_hour = s.source_hour
JOIN widths w ON (
    w.optimizationid, w.node_count, w.timewindow, w.status, w.optimizationtype, w.partnerid,
    w.dfsstate, w.regulatory_domain, w.triggers, w.solver_version, w.app_version, w.solver_runtime,
    w.optimizer_e2e_runtime, w.source_hour
) IS NOT DISTINCT FROM (
    s.optimizationid, s.node_count, s.timewindow, s.status, s.optimizationtype, s.partnerid,
    s.dfsstate, s.regulatory_domain, s.triggers, s.solver_version, s.app_version, s.solver_runtime,
    s.optimizer_e2e_runtime, s.source_hour
)
WHERE hours.pending OR hours.finished
