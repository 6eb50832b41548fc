-- uses: summary_values
SELECT
    source_hour[1:10]::DATE AS source_day,
    dimension,
    value,
    count(*) AS runs,
    sum(channelchangeall)::BIGINT AS changed_runs,
    sum(COLUMNS('^(dormantall|islanded_nodes|dfsbadrecomm|bhmismatch)$'))::BIGINT,
    avg(solver_runtime) AS avg_solver_runtime
FROM (SELECT DISTINCT *, unnest(run_values) AS value FROM summary_values)
GROUP BY ALL
