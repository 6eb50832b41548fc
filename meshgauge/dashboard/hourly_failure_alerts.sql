-- uses: staged_records
WITH hourly AS (
    SELECT
        partnerid,
        source_hour,
        strptime(source_hour, '%Y-%m-%d %H') AS clock,
        count(*) AS row_count,
        count(*) FILTER (status <> 'succeeded') AS failures
    FROM staged_records
    WHERE status IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        this.* EXCLUDE (clock),
        coalesce(sum(past.row_count), 0)::BIGINT AS base_rows,
        coalesce(sum(past.failures), 0)::BIGINT AS base_failures,
        nullif(nullif(sum(past.failures) / sum(past.row_count), 0), 1) AS p
    FROM hourly this
    LEFT JOIN hourly past
        ON past.partnerid IS NOT DISTINCT FROM this.partnerid
        AND date_diff('hour', past.clock, this.clock) BETWEEN 1 AND 24
    GROUP BY ALL
)
SELECT
    * EXCLUDE (p),
    round((failures - row_count * p) / sqrt(row_count * p * (1 - p)), 6) AS z_score,
    (z_score > 3 AND failures >= 3) IS TRUE AS alert
FROM compared
