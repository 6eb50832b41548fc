-- uses: selection_cube
WITH earlier AS (SELECT * FROM staged_runs WHERE year || month || day < '20250303'),
first_merge AS (WITH staged_runs AS (FROM earlier) FROM ${selection_cube}),
weighted AS (
    SELECT *, 1 AS stored, 1 AS added FROM selection_cube UNION ALL SELECT *, 0, -1 FROM first_merge
)
SELECT dimension, value, sum(stored)::BIGINT AS stored_rows, sum(added)::BIGINT AS added_rows
FROM weighted UNPIVOT INCLUDE NULLS (value FOR dimension IN (COLUMNS(* EXCLUDE (stored, added))))
GROUP BY ALL
