-- uses: located_lines
WITH objects AS (
    SELECT path, line_no, slot, 'top' AS level, object::JSON AS object FROM located_lines
    UNION ALL
    SELECT path, line_no, slot, 'info', json_extract(object, '$.info') FROM located_lines
),
seen AS (
    SELECT path, line_no, slot, level, entry.key AS key_name, arg_max(entry.type, entry.id) AS type
    FROM (FROM objects WHERE slot IS NOT NULL AND json_type(object) = 'OBJECT') source,
        (SELECT key, type, id FROM json_each(source.object)) entry
    GROUP BY ALL
)
SELECT
    level,
    key_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
        ELSE 'number'
    END AS kind,
    CASE level
        WHEN 'top' THEN key_name IN (
            'id', 'createdAt', 'status', 'nodes', 'topology', 'optimizationType', 'optimizedTopology',
            'locationProfile', 'triggers', 'info', 'nol', 'locationId', 'gatewayNodes', 'wifiConfig',
            'chaingains', 'chanUtilizations', 'channelGainsOut', 'cliDlRates', 'edgesFixed',
            'estimatedPhyRate', 'observedPhyrate', 'model', 'nickname', 'origRequest', 'orphanNodes',
            'planGain', 'predictions', 'solverProgress', 'stats', 'temporaryTopology', 'topologyRelDiff'
        )
        ELSE regexp_full_match(key_name, 'cluster_\d')
            OR key_name IN ('baseline', 'optimization_time_since_created', 'optimizer_e2e_runtime')
    END AS declared,
    count(*) AS lines,
    min(slot) AS first_slot,
    max(slot) AS last_slot
FROM seen
GROUP BY ALL
