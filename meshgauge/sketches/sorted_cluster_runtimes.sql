-- All the runtimes behind each group of estimated quantiles, ascending.
-- uses: cluster_unpivot
SELECT
    source_hour[1:10]::DATE AS source_day, solver_version, list_sort(list(last_runtime)) AS runtimes
FROM cluster_unpivot
WHERE last_runtime IS NOT NULL
GROUP BY ALL
