-- uses: home_records
SELECT
    locationid,
    max(created_at) AS last_run_at,
    last_success_at,
    count(DISTINCT id) FILTER (status <> 'succeeded' AND (created_at > last_success_at) IS NOT FALSE)
        AS open_failures,
    open_failures >= 3 AS alert
FROM (
    SELECT
        *, max(created_at) FILTER (status = 'succeeded') OVER (PARTITION BY locationid) AS last_success_at
    FROM home_records
    WHERE status IS NOT NULL
)
GROUP BY locationid, last_success_at
