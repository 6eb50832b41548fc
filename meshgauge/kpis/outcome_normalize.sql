SELECT
    optimizationid,
    dt::VARCHAR AS attempt_day,
    count(*) FILTER (topology_change_status = 'succeeded') > 0 AS applied
FROM change_outcomes
WHERE source_type = 'MESH' AND dt >= '2025-03-05' AND optimizationid IS NOT NULL
GROUP BY ALL
