-- uses: flagged_summary
SELECT source_hour, optimizationid, timewindow, topology_change_succeeded, topology_change_failed
FROM flagged_summary
