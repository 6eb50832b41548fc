-- uses: backhaul_vertices, backhaul_paths
WITH gateways AS (SELECT optimizationid, nodemac AS upstream FROM backhaul_vertices WHERE is_gateway),
routes AS (
    FROM backhaul_paths SEMI JOIN gateways USING (optimizationid, upstream)
    UNION ALL
    SELECT optimizationid, upstream, upstream, 0 FROM gateways
)
SELECT optimizationid, nodemac, hops, upstream AS gateway
FROM backhaul_vertices LEFT JOIN routes USING (optimizationid, nodemac)
QUALIFY 1 = row_number() OVER (PARTITION BY optimizationid, nodemac ORDER BY hops, upstream)
