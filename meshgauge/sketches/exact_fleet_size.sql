-- The exact counts that the fleet size sketches estimate.
-- uses: staged_records, flat_nodes
SELECT
    partnerid,
    model,
    firmware,
    count(*) AS sightings,
    count(DISTINCT nodemac) AS devices,
    count(DISTINCT locationid) AS homes
FROM flat_nodes JOIN staged_records USING (row_no)
WHERE side = 'current' AND nodemac IS NOT NULL
GROUP BY ALL
