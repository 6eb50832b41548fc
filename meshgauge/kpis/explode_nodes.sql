-- uses: staged_records, flat_nodes
SELECT
    optimizationid, slot, side, node_pos, nodemac, model, firmware, claims_gateway,
    len(radios)::INT AS radios
FROM flat_nodes JOIN staged_records USING (row_no)
