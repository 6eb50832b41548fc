-- uses: staged_records
SELECT
    source_hour,
    row_count,
    list_filter(['00', '15', '30', '45'], lambda m: NOT list_contains(minutes, m)) AS missing_minutes,
    len(minutes) = 4 AS complete,
    finished,
    complete AND NOT finished AS pending
FROM (
    SELECT
        source_hour,
        count(*) AS row_count,
        list(DISTINCT minute) AS minutes,
        source_hour IN (SELECT source_hour FROM finished_hours) AS finished
    FROM staged_records
    GROUP BY source_hour
)
