-- uses: summary_values
SELECT DISTINCT dimension, unnest(list_append(run_values, 'All')) AS value
FROM summary_values
WHERE triggers IS NOT NULL
