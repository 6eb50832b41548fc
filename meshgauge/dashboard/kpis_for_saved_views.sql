-- uses: summary_values, failed_picks
SELECT
    view_id,
    count(run_no) AS runs,
    coalesce(sum(channelchangeall), 0)::BIGINT AS changed_runs,
    coalesce(sum(islanded_nodes), 0)::BIGINT AS islanded_nodes,
    coalesce(sum(dfsbadrecomm), 0)::BIGINT AS dfsbadrecomm,
    coalesce(sum(bhmismatch), 0)::BIGINT AS bhmismatch,
    len(list_distinct(flatten(list(nodemac)))) AS distinct_nodes,
    avg(solver_runtime) AS avg_solver_runtime
FROM (SELECT view_id FROM dashboard_views)
LEFT JOIN (FROM failed_picks WHERE failed = []) USING (view_id)
LEFT JOIN (FROM summary_values WHERE dimension = 'status') USING (run_no)
GROUP BY view_id
