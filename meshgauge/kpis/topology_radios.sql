-- uses: staged_records, flat_radios
SELECT
    optimizationid, slot, side, node_pos, radio_pos, nodemac, model,
    freqband, channel, channelwidth, parentid, parentvaptype, region, vaps
FROM flat_radios JOIN staged_records USING (row_no)
