-- One row per solver cluster.
-- uses: staged_records
SELECT
    row_no,
    cluster_no,
    unnest(cluster),
    len(cluster.ap_list)::INT AS ap_count,
    CASE
        WHEN isfinite(try_cast(cluster.solver_runtime[-1] AS DOUBLE))
        THEN try_cast(cluster.solver_runtime[-1] AS DOUBLE)
    END AS last_runtime,
    cluster.ap_list IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY row_no ORDER BY len(cluster.ap_list) DESC NULLS LAST, cluster_no
    ) AS dominant
FROM (
    SELECT
        row_no,
        field[9:]::INT AS cluster_no,
        from_json(
            to_json(info) -> field,
            '{"solver_version": "VARCHAR", "app_version": "VARCHAR", "ap_list": ["VARCHAR"],
              "solver_runtime": ["VARCHAR"], "solver_status": ["VARCHAR"],
              "solver_mipgap": ["VARCHAR"], "solver_objvalue": ["VARCHAR"]}'
        ) AS cluster
    FROM (SELECT row_no, info, unnest(json_keys(to_json(info))) AS field FROM staged_records)
    WHERE starts_with(field, 'cluster_')
)
WHERE cluster IS NOT NULL
