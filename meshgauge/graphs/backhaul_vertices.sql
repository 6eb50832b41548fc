-- The proposed nodes of each run.
-- uses: staged_records, flat_nodes
SELECT optimizationid, nodemac, bool_or(claims_gateway IS TRUE) AS is_gateway
FROM flat_nodes JOIN staged_records USING (row_no)
WHERE side = 'proposed' AND optimizationid IS NOT NULL AND nodemac IS NOT NULL
GROUP BY ALL
