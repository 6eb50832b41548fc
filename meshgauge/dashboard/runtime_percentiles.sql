-- uses: staged_records
SELECT
    optimizationtype,
    node_count,
    len(sorted) AS row_count,
    sorted[(50 * row_count + 99) // 100] AS p50,
    sorted[(90 * row_count + 99) // 100] AS p90,
    sorted[(99 * row_count + 99) // 100] AS p99,
    sorted[-1] AS max_runtime
FROM (
    SELECT optimizationtype, node_count, list_sort(list(optimizer_e2e_runtime)) AS sorted
    FROM staged_records
    WHERE optimizer_e2e_runtime >= 0
    GROUP BY ALL
)
