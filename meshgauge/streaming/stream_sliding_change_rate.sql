-- uses: staged_records, flat_pairs
SELECT
    window_start,
    partnerid,
    count(*) AS row_count,
    count(*) FILTER (row_no IN (SELECT row_no FROM flat_pairs WHERE retuned)) AS changed_rows,
    avg((row_no IN (SELECT row_no FROM flat_pairs WHERE retuned))::INT) AS change_rate
FROM (
    SELECT *, to_timestamp((floor(epoch(created_at) / 900) - unnest(range(4))) * 900) AS window_start
    FROM staged_records
    WHERE created_at IS NOT NULL
)
GROUP BY window_start, partnerid
