-- uses: staged_records, refresh_kpi_tables, pending_hours
WITH waiting AS (
    SELECT *
    FROM staged_runs
    WHERE format('{}-{}-{} {}', year, month, day, hour)
        IN (SELECT source_hour FROM pending_hours WHERE pending)
),
selections AS (WITH staged_runs AS (FROM waiting) SELECT count(*) AS n FROM ${selection_cube})
SELECT
    source_hour,
    count(bandcount) AS summary_rows,
    coalesce(sum(bandcount), 0)::BIGINT AS bandcount,
    count(*) FILTER (topology_change_succeeded = 1) AS applied_runs,
    count(*) FILTER (topology_change_failed = 1) AS failed_runs,
    1::BIGINT AS log_entries,
    (SELECT n FROM selections) AS selection_rows
FROM pending_hours LEFT JOIN refresh_kpi_tables USING (source_hour)
WHERE pending
GROUP BY source_hour
