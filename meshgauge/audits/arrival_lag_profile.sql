-- uses: staged_records
SELECT
    source_day,
    CASE
        WHEN lag > 1440 THEN 'older'
        WHEN lag > 60 THEN 'within_day'
        WHEN lag > 15 THEN 'within_hour'
        WHEN lag IN (0, 15) THEN 'on_time'
        WHEN lag < 0 THEN 'early'
        ELSE 'unknown'
    END AS lag_class,
    count(*) AS row_count,
    max(lag) AS max_lag_minutes,
    count(*) FILTER (timewindow <> source_hour) AS other_hour_rows
FROM (
    SELECT
        *,
        (epoch(strptime(slot, '%Y-%m-%d %H:%M')) / 60 - floor(epoch(created_at) / 900) * 15)::BIGINT AS lag
    FROM staged_records
)
GROUP BY ALL
