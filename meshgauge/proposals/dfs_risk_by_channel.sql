-- uses: staged_records, flat_pairs, flat_radar_entries
WITH mentions AS (
    SELECT
        row_no,
        planned.channel,
        true AS is_proposal,
        unchecked AS by_any_radio,
        EXISTS (
            FROM flat_radar_entries e
            WHERE e.row_no = p.row_no AND e.channel = p.planned.channel AND e.unchecked
                AND e.nodeId = p.nodemac AND e.freqBand = p.freqband
        ) AS by_own_radio
    FROM flat_pairs p
    WHERE planned.channel IN (SELECT unnest(range(52, 65, 4) || range(100, 145, 4))::VARCHAR)
    UNION ALL BY NAME
    SELECT row_no, channel, false AS is_proposal, try_cast(radarsPerHour AS DOUBLE) AS radars
    FROM flat_radar_entries
)
SELECT
    regulatory_domain,
    channel,
    count(*) FILTER (is_proposal) AS proposals,
    count(*) FILTER (by_any_radio) AS unchecked,
    count(*) FILTER (by_own_radio) AS unchecked_own_radio,
    count(*) FILTER (NOT is_proposal) AS radar_entries,
    avg(radars) FILTER (isfinite(radars)) AS avg_radars_per_hour
FROM mentions JOIN staged_records USING (row_no)
GROUP BY ALL
