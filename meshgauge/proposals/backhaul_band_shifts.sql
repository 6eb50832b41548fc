-- uses: staged_records, flat_nodes, flat_radios
WITH uplinks AS (
    SELECT
        row_no,
        side,
        nodemac,
        coalesce(string_agg(DISTINCT freqband, '+' ORDER BY freqband), '') AS bands,
        list(parentid).list_distinct().list_sort() AS parents
    FROM flat_nodes LEFT JOIN (FROM flat_radios WHERE is_link) USING (row_no, side, nodemac)
    GROUP BY ALL
)
SELECT
    partnerid,
    now.bands AS from_bands,
    planned.bands AS to_bands,
    count(*) AS nodes,
    count(*) FILTER (now.parents <> planned.parents) AS reparented
FROM uplinks now JOIN uplinks planned USING (row_no, nodemac) JOIN staged_records USING (row_no)
WHERE now.side = 'current' AND planned.side = 'proposed'
GROUP BY ALL
