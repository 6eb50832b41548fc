-- uses: backhaul_paths
SELECT
    optimizationid,
    upstream AS nodemac,
    count(*) FILTER (hops = 1)::INT AS children,
    count(*)::INT AS dependents,
    max(hops) AS depth
FROM backhaul_paths path
WHERE path.nodemac <> upstream
GROUP BY optimizationid, upstream
