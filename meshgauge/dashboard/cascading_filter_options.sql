-- uses: summary_values, failed_picks
SELECT view_id, dimension, value, count(DISTINCT run_no) AS runs
FROM failed_picks
JOIN (
    SELECT run_no, dimension, unnest(run_values) AS value FROM summary_values WHERE triggers IS NOT NULL
) USING (run_no)
WHERE (failed = [] OR failed = [dimension]) AND value IS DISTINCT FROM 'All'
GROUP BY ALL
