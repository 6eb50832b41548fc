-- uses: staged_records
SELECT
    source_hour,
    count(*) AS row_count,
    count(DISTINCT (slot, filename)) AS files,
    1::BIGINT AS releases
FROM staged_records
GROUP BY source_hour
HAVING count(DISTINCT slot) = 4
