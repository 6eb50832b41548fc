-- uses: staged_records, landed_records, core_summary
WITH late AS (
    FROM landed_records WHERE NOT file_is_staged AND slot <= (SELECT max(slot) FROM staged_records)
),
enlarged AS (FROM staged_runs UNION ALL BY NAME SELECT * EXCLUDE (slot) FROM late),
rebuilt AS (WITH staged_runs AS (FROM enlarged) FROM ${flagged_summary})
SELECT * FROM rebuilt WHERE source_hour IN (SELECT slot[1:13] FROM late)
UNION ALL
SELECT * FROM core_summary WHERE source_hour NOT IN (SELECT slot[1:13] FROM late)
