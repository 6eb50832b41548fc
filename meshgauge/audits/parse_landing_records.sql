-- uses: landed_records
SELECT
    path,
    line_no,
    slot,
    filename,
    id AS optimizationid,
    createdAt AS createdat,
    status,
    locationId AS locationid,
    locationProfile.features.partnerId AS partnerid,
    triggers,
    cardinality(nodes)::INT AS node_count,
    len(topology)::INT AS current_nodes,
    len(nol)::INT AS radar_entries,
    [node.nickname FOR node IN optimizedTopology] AS nicknames,
    flatten([[radio.channel FOR radio IN node.wifiConfig] FOR node IN optimizedTopology])
        AS proposed_channels,
    list_filter([try_cast(info.optimizer_e2e_runtime AS DOUBLE)], lambda n: isfinite(n))[1]
        AS optimizer_e2e_runtime
FROM landed_records
