-- uses: flagged_summary
SELECT
    timewindow,
    count(*) AS runs,
    sum(channelchangeall)::BIGINT AS changed_runs,
    sum(topology_change_succeeded)::BIGINT AS applied_runs,
    sum(topology_change_failed)::BIGINT AS failed_runs,
    sum(COLUMNS('^(dormantall|bhrecomm|islanded_nodes|dfsbadrecomm|bhmismatch)$'))::BIGINT,
    changed_runs / runs AS change_rate,
    applied_runs / nullif(applied_runs + failed_runs, 0) AS success_rate,
    avg(solver_runtime) AS avg_solver_runtime,
    avg(optimizer_e2e_runtime) AS avg_e2e_runtime
FROM flagged_summary
GROUP BY timewindow
