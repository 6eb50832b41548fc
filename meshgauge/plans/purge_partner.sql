-- uses: rows_per_bucket
WITH others AS (FROM staged_runs WHERE locationprofile.features.partnerId IS DISTINCT FROM 'p-d453'),
purged AS (WITH staged_runs AS (FROM others) FROM ${rows_per_bucket})
SELECT b.table_name, b.bucket, b.n AS rows_before, coalesce(a.n, 0) AS rows_after
FROM rows_per_bucket b
LEFT JOIN purged a ON a.table_name = b.table_name AND a.bucket IS NOT DISTINCT FROM b.bucket
