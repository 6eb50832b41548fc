-- One row per radar entry that is about a DFS channel.
-- uses: staged_records
SELECT row_no, unnest(entry), entry.state = 'not_started' AS unchecked
FROM (SELECT row_no, unnest(nol) AS entry FROM staged_records)
WHERE entry.channel IN (SELECT n::VARCHAR FROM range(52, 145, 4) t(n) WHERE n NOT BETWEEN 68 AND 96)
