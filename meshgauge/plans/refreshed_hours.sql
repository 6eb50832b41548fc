-- The state of each staged hour after a refresh, expiry and the publishing of the filter lists.
-- uses: refresh_kpi_tables, pending_hours
WITH waiting AS (
    SELECT *
    FROM staged_runs
    WHERE format('{}-{}-{} {}', year, month, day, hour)
        IN (SELECT source_hour FROM pending_hours WHERE pending)
),
options AS (WITH staged_runs AS (FROM waiting) SELECT count(*) AS n FROM ${build_filter_options})
SELECT
    source_hour,
    if(source_hour >= '2025-02-27', any_value(row_count), 0) AS staged_rows,
    bool_or(finished OR pending) AS finished,
    count(bandcount) AS summary_rows,
    count(*) FILTER (channelchangeall = 1) AS changed_runs,
    count(*) FILTER (topology_change_succeeded = 1) AS applied_runs,
    count(*) FILTER (topology_change_failed = 1) AS failed_runs,
    (SELECT n FROM options) AS filter_options
FROM pending_hours LEFT JOIN refresh_kpi_tables USING (source_hour)
GROUP BY source_hour
