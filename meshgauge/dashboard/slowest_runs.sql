-- uses: staged_records
SELECT
    source_day,
    partnerid,
    row_number() OVER (
        PARTITION BY source_day, partnerid ORDER BY max(optimizer_e2e_runtime) DESC, optimizationid
    )::INT AS place,
    optimizationid,
    max(optimizer_e2e_runtime) AS runtime,
    max(node_count) AS node_count
FROM staged_records
WHERE optimizationid IS NOT NULL AND optimizer_e2e_runtime >= 0
GROUP BY source_day, partnerid, optimizationid
QUALIFY place <= 10
