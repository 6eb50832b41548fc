-- One row per radio pair: the radio `now`, the radio as `planned`, and the findings about them.
-- uses: staged_records, flat_nodes, flat_radios, flat_radar_entries
SELECT
    now.row_no,
    now.nodemac,
    now.freqband,
    now,
    planned,
    now.is_pod OR now.claims_gateway IS FALSE AS is_extender,
    (now.channel <> planned.channel OR now.channelwidth <> planned.channelwidth) IS TRUE AS retuned,
    len(list_filter(now.vaps, lambda v: v = 'home'))::INT AS fhvaps,
    EXISTS (
        FROM flat_radar_entries entry
        WHERE entry.row_no = now.row_no AND entry.channel = planned.channel AND entry.unchecked
    ) AS unchecked,
    planned.is_link
        AND NOT EXISTS (
            FROM flat_nodes parent
            WHERE parent.row_no = now.row_no AND parent.side = 'proposed'
                AND parent.nodemac = planned.parentid AND parent.radios IS NULL
        )
        AND NOT EXISTS (
            FROM flat_radios parent
            WHERE parent.row_no = now.row_no AND parent.side = 'proposed'
                AND parent.nodemac = planned.parentid
                AND (parent.channel <> planned.channel) IS NOT TRUE
        ) AS mismatched
FROM flat_radios now
JOIN flat_radios planned
    ON planned.row_no = now.row_no AND planned.nodemac = now.nodemac AND planned.freqband = now.freqband
WHERE now.side = 'current' AND planned.side = 'proposed'
