-- The nodes that are current in at least 1% of the staged rows, found by counting all nodes.
-- uses: flat_nodes
SELECT
    nodemac, count(DISTINCT row_no) AS node_rows, (SELECT count(*) FROM staged_runs) AS total_rows
FROM flat_nodes
WHERE side = 'current' AND nodemac IS NOT NULL
GROUP BY nodemac
HAVING 100 * node_rows >= total_rows
