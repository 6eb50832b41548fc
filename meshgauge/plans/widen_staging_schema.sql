-- uses: staged_records, flat_clusters, landed_records
WITH widened AS (
    SELECT source_day, (SELECT list(cluster_no) FROM flat_clusters c WHERE c.row_no = s.row_no) AS numbers
    FROM staged_records s
    UNION ALL BY NAME
    SELECT
        slot[1:10]::DATE AS source_day,
        list_filter(range(16), lambda n: json_type(object, '$.info.cluster_' || n) = 'OBJECT') AS numbers,
        json_extract_string(object, '$.planGain') AS plan_gain,
        json_array_length(object, '$.gatewayNodes') AS gateways
    FROM landed_records
    WHERE NOT file_is_staged
)
SELECT
    source_day,
    count(*) AS row_count,
    count(plan_gain) AS plan_gain_rows,
    coalesce(sum(gateways), 0)::BIGINT AS gateway_nodes,
    coalesce(sum(len(numbers)), 0)::BIGINT AS clusters,
    coalesce(sum(len(list_filter(numbers, lambda n: n >= 10))), 0)::BIGINT AS added_clusters
FROM widened
GROUP BY source_day
