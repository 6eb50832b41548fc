-- uses: home_records, flat_radios, flat_pairs
WITH runs AS (
    SELECT
        locationid,
        id,
        lead(id) OVER (PARTITION BY locationid ORDER BY min(created_at), id) AS next_id
    FROM home_records
    GROUP BY locationid, id
),
moved AS (
    SELECT locationid, id, list(DISTINCT [nodemac, freqband, planned.channel]) AS targets
    FROM flat_pairs JOIN home_records USING (row_no)
    WHERE now.channel <> planned.channel
    GROUP BY ALL
),
found AS (
    SELECT locationid, id AS next_id, list([nodemac, freqband, channel]) AS in_place
    FROM flat_radios JOIN home_records USING (row_no)
    WHERE side = 'current'
    GROUP BY ALL
)
SELECT
    locationid,
    id AS optimizationid,
    len(targets) AS moves,
    next_id AS next_optimizationid,
    if(next_id IS NULL, NULL, len(list_filter(targets, lambda t: list_contains(in_place, t)))) AS adopted,
    EXISTS (
        FROM change_outcomes o
        WHERE o.optimizationid = id AND source_type = 'MESH' AND topology_change_status = 'succeeded'
    ) AS reported_applied
FROM runs JOIN moved USING (locationid, id) LEFT JOIN found USING (locationid, next_id)
