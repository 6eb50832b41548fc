-- uses: backhaul_paths
WITH loops AS (
    SELECT DISTINCT there.optimizationid, list(there.upstream ORDER BY there.upstream) AS members
    FROM backhaul_paths there
    JOIN backhaul_paths back
        ON back.optimizationid = there.optimizationid
        AND back.nodemac = there.upstream AND back.upstream = there.nodemac
    GROUP BY there.optimizationid, there.nodemac
)
SELECT
    optimizationid,
    members[1] AS first_node,
    members,
    len(members)::INT AS loop_size,
    EXISTS (
        FROM backhaul_paths edge
        WHERE edge.optimizationid = loops.optimizationid AND hops = 1
            AND list_contains(members, nodemac) AND NOT list_contains(members, upstream)
    ) AS has_exit
FROM loops
