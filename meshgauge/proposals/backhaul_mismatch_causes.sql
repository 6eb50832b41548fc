-- uses: staged_records, flat_nodes, flat_radios, flat_pairs
WITH tunings AS (
    SELECT row_no, side, nodemac, list(channel).list_distinct().list_sort() AS channels
    FROM flat_nodes LEFT JOIN flat_radios USING (row_no, side, nodemac)
    GROUP BY ALL
)
SELECT
    optimizationid,
    source_hour,
    pair.nodemac,
    freqband,
    planned.channel,
    planned.parentid,
    coalesce(after.channels, []) AS parent_channels,
    CASE
        WHEN after.nodemac IS NULL THEN if(before.nodemac IS NULL, 'parent_unknown', 'parent_dropped')
        ELSE if(list_contains(before.channels, planned.channel), 'parent_moved', 'wrong_channel')
    END AS cause
FROM flat_pairs pair
JOIN staged_records USING (row_no)
LEFT JOIN tunings before
    ON before.row_no = pair.row_no AND before.nodemac = planned.parentid AND before.side = 'current'
LEFT JOIN tunings after
    ON after.row_no = pair.row_no AND after.nodemac = planned.parentid AND after.side = 'proposed'
WHERE mismatched
