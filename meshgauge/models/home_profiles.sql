-- The figures by which homes are segmented.
-- uses: staged_records, flat_pairs
SELECT
    locationid,
    count(*) AS row_count,
    avg(coalesce(len(topology), 0)) AS avg_nodes,
    avg((status IS DISTINCT FROM 'succeeded')::INT) AS failure_share,
    avg((row_no IN (SELECT row_no FROM flat_pairs WHERE retuned))::INT) AS change_share
FROM staged_records
WHERE locationid IS NOT NULL
GROUP BY locationid
