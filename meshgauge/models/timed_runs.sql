-- The runs that the runtime model trains on or, if they are new, predicts for.
-- uses: staged_records
SELECT
    optimizationid, min(source_day) >= '2025-03-03' AS is_new, max(optimizer_e2e_runtime) AS runtime
FROM staged_records
WHERE optimizationid IS NOT NULL AND optimizer_e2e_runtime > 0
GROUP BY optimizationid
