-- One row per node entry of either topology.
-- uses: staged_records
SELECT
    row_no,
    side,
    node_pos::INT AS node_pos,
    node.id AS nodemac,
    node.model,
    node.firmwareVersion AS firmware,
    node.isGateway AS claims_gateway,
    node.wifiConfig AS radios,
    coalesce(node.model ILIKE '%podx%', false) AS is_pod
FROM (
    SELECT row_no, 'current' AS side, unnest(range(len(topology))) AS node_pos, unnest(topology) AS node
    FROM staged_records
    UNION ALL BY NAME
    SELECT
        row_no,
        'proposed' AS side,
        unnest(range(len(optimizedtopology))) AS node_pos,
        unnest(optimizedtopology) AS node
    FROM staged_records
)
