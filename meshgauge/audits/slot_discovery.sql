-- uses: located_lines, staged_records
SELECT
    *,
    CASE
        WHEN staged_rows > 0 THEN if(unstaged_files > 0, 'late', 'loaded')
        ELSE if(files > 0, 'new', 'missing')
    END AS state
FROM (
    SELECT
        slot,
        (SELECT count(DISTINCT filename) FROM located_lines l WHERE l.slot = q.slot) AS files,
        (SELECT count(*) FROM located_lines l WHERE l.slot = q.slot AND NOT blank) AS lines,
        (
            SELECT count(DISTINCT filename)
            FROM located_lines l ANTI JOIN staged_records USING (slot, filename)
            WHERE l.slot = q.slot
        ) AS unstaged_files,
        (SELECT count(*) FROM staged_records s WHERE s.slot = q.slot) AS staged_rows
    FROM (
        SELECT strftime(range, '%Y-%m-%d %H:%M') AS slot
        FROM range(TIMESTAMP '2025-02-27', TIMESTAMP '2025-03-07', INTERVAL 15 MINUTE)
    ) q
)
