-- uses: staged_records
SELECT slot, count(*) AS rows_before, count(*) FILTER (source_day >= '2025-02-27') AS rows_after
FROM staged_records
GROUP BY slot
