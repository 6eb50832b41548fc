-- uses: staged_records, flat_nodes
SELECT
    optimizationid,
    source_hour,
    nodemac,
    now.model,
    now.firmware,
    [r.freqBand FOR r IN coalesce(now.radios, [])].list_distinct().list_sort() AS current_bands,
    [r.parentId FOR r IN coalesce(now.radios, []) IF r.parentId <> ''].list_distinct().list_sort()
        AS current_parents,
    [r.freqBand FOR r IN coalesce(next.radios, [])].list_distinct().list_sort() AS proposed_bands,
    [r.parentId FOR r IN coalesce(next.radios, []) IF r.parentId <> ''].list_distinct().list_sort()
        AS proposed_parents
FROM flat_nodes now JOIN flat_nodes next USING (row_no, nodemac) JOIN staged_records USING (row_no)
WHERE now.side = 'current' AND next.side = 'proposed'
