-- uses: flat_clusters
WITH steps AS (
    SELECT
        solver_version,
        pass_no,
        solver_status[pass_no] AS status,
        pass_no = len(solver_runtime) AS is_last,
        try_cast(solver_runtime[pass_no] AS DOUBLE) AS seconds,
        try_cast(solver_mipgap[pass_no] AS DOUBLE) AS gap,
        try_cast(solver_objvalue[pass_no] AS DOUBLE) AS objective,
        lag(objective) OVER (PARTITION BY row_no, cluster_no ORDER BY pass_no) AS earlier
    FROM (SELECT *, generate_subscripts(solver_runtime, 1)::INT AS pass_no FROM flat_clusters)
)
SELECT
    solver_version,
    pass_no,
    count(*) AS passes,
    count(*) FILTER (status = 'optimal') AS optimal,
    count(*) FILTER (is_last) AS last_passes,
    avg(seconds) FILTER (isfinite(seconds)) AS avg_runtime,
    avg(gap) FILTER (isfinite(gap)) AS avg_mipgap,
    count(*) FILTER (isfinite(objective) AND isfinite(earlier) AND objective > earlier) AS improved
FROM steps
GROUP BY ALL
