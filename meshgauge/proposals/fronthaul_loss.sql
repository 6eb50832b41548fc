-- uses: staged_records, flat_pairs
SELECT optimizationid, locationid, scope, target, max(serving) AS lost_radios
FROM (
    SELECT
        row_no,
        if(nodemac IS NULL, 'band', 'node') AS scope,
        coalesce(nodemac, freqband) AS target,
        count(*) FILTER (list_contains(now.vaps, 'home')) AS serving,
        count(*) FILTER (list_contains(planned.vaps, 'home')) AS still_serving
    FROM flat_pairs
    WHERE now.vaps IS NOT NULL AND planned.vaps IS NOT NULL
    GROUP BY GROUPING SETS ((row_no, nodemac), (row_no, freqband))
)
JOIN staged_records USING (row_no)
WHERE serving > 0 AND still_serving = 0
GROUP BY ALL
