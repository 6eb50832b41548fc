-- uses: staged_records
SELECT
    optimizationid,
    count(*) AS deliveries,
    count(DISTINCT (slot, filename)) AS files,
    count(DISTINCT source_hour) AS source_hours,
    count(DISTINCT (
        createdat, status, list_sort(map_entries(nodes)), topology, optimizationtype,
        optimizedtopology, locationprofile, triggers, info, nol, locationid
    )) AS versions,
    min(slot) AS first_slot,
    max(slot) AS last_slot
FROM staged_records
WHERE optimizationid IS NOT NULL
GROUP BY optimizationid
HAVING deliveries > 1
