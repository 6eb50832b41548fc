-- uses: core_summary
WITH releases AS (
    SELECT
        partnerid,
        optimizationtype,
        solver_version,
        count(*) AS runs,
        count(*) FILTER (islanded_nodes + dfsbadrecomm + bhmismatch > 0) AS faulty_runs,
        (sum(runs) OVER alike - runs)::BIGINT AS other_runs,
        (sum(faulty_runs) OVER alike - faulty_runs)::BIGINT AS other_faulty_runs,
        avg(solver_runtime) AS avg_solver_runtime,
        sum(faulty_runs) OVER alike / sum(runs) OVER alike AS p
    FROM core_summary
    WHERE solver_version IS NOT NULL
    GROUP BY partnerid, optimizationtype, solver_version
    WINDOW alike AS (PARTITION BY partnerid, optimizationtype)
)
SELECT
    * EXCLUDE (p),
    faulty_runs / runs - other_faulty_runs / nullif(other_runs, 0) AS rate_gap,
    if(p IN (0, 1), NULL, rate_gap / sqrt(p * (1 - p) * (1 / runs + 1 / nullif(other_runs, 0))))
        AS z_score
FROM releases
