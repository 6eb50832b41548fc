-- uses: staged_records, flat_pairs
SELECT
    optimizationid,
    source_hour,
    nodemac,
    freqband,
    now.channel AS current_channel,
    planned.channel AS proposed_channel,
    now.channelwidth AS current_channelwidth,
    planned.channelwidth AS proposed_channelwidth,
    now.parentid AS current_parentid,
    planned.parentid AS proposed_parentid,
    now.vaps AS current_vaps,
    planned.vaps AS proposed_vaps
FROM flat_pairs JOIN staged_records USING (row_no)
