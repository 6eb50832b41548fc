-- The lines of slot files, parsed as far as the KPIs need, and whether their file or slot is staged.
-- uses: located_lines, staged_records
SELECT
    line.*,
    unnest(from_json(object, replace(replace(
        '{"id": "VARCHAR", "createdAt": "VARCHAR", "status": "VARCHAR", "locationId": "VARCHAR",
          "optimizationType": "VARCHAR", "triggers": ["VARCHAR"], "nodes": "MAP(VARCHAR, VARCHAR)",
          "topology": [$node], "optimizedTopology": [$node],
          "nol": [{"channel": "VARCHAR", "state": "VARCHAR"}],
          "locationProfile":
              {"region": "VARCHAR", "features": {"partnerId": "VARCHAR", "dfsMode": "VARCHAR"}},
          "info": {"optimizer_e2e_runtime": "VARCHAR",
              "cluster_0": $cluster, "cluster_1": $cluster, "cluster_2": $cluster,
              "cluster_3": $cluster, "cluster_4": $cluster, "cluster_5": $cluster,
              "cluster_6": $cluster, "cluster_7": $cluster, "cluster_8": $cluster,
              "cluster_9": $cluster}}',
        '$node',
        '{"id": "VARCHAR", "model": "VARCHAR", "nickname": "VARCHAR", "isGateway": "BOOLEAN",
          "firmwareVersion": "VARCHAR",
          "wifiConfig": [{"channel": "VARCHAR", "channelWidth": "VARCHAR", "freqBand": "VARCHAR",
                          "parentId": "VARCHAR", "vaps": ["VARCHAR"]}]}'),
        '$cluster',
        '{"solver_version": "VARCHAR", "app_version": "VARCHAR", "ap_list": ["VARCHAR"],
          "solver_runtime": ["VARCHAR"]}'
    ))),
    EXISTS (FROM staged_records s WHERE s.slot = line.slot) AS slot_is_staged,
    EXISTS (FROM staged_records s WHERE s.slot = line.slot AND s.filename = line.filename)
        AS file_is_staged
FROM located_lines line
WHERE slot IS NOT NULL AND NOT blank
