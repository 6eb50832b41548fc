-- The size of each filter list after a first refresh, beside the totals of the other tables.
-- uses: refresh_kpi_tables, pending_hours
WITH waiting AS (
    SELECT *
    FROM staged_runs
    WHERE format('{}-{}-{} {}', year, month, day, hour)
        IN (SELECT source_hour FROM pending_hours WHERE pending)
),
options AS (WITH staged_runs AS (FROM waiting) FROM ${build_filter_options}),
selections AS (WITH staged_runs AS (FROM waiting) SELECT count(*) AS n FROM ${selection_cube}),
logged AS (
    SELECT source_hour FROM finished_hours UNION SELECT source_hour FROM pending_hours WHERE pending
)
SELECT
    dimension,
    count(*) AS options,
    (SELECT count(*) FROM refresh_kpi_tables) AS summary_rows,
    (SELECT n FROM selections) AS selection_rows,
    (SELECT count(*) FROM refresh_kpi_tables WHERE topology_change_succeeded = 1) AS applied_runs,
    (SELECT count(*) FROM logged) AS logged_hours
FROM options
GROUP BY dimension
