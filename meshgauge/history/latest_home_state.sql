-- uses: home_records, flat_nodes
SELECT
    locationid,
    created_at,
    optimizationid,
    slot,
    max(status) AS status,
    list(nodemac).list_distinct().list_sort() AS nodemac,
    list(firmware).list_distinct().list_sort() AS device_firmwareversion,
    first_created_at
FROM (
    SELECT *, min(created_at) OVER (PARTITION BY locationid) AS first_created_at
    FROM home_records
    QUALIFY 1 = rank() OVER (PARTITION BY locationid ORDER BY created_at DESC, id DESC, slot DESC)
)
LEFT JOIN (FROM flat_nodes WHERE side = 'current') USING (row_no)
GROUP BY ALL
