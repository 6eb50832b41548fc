-- uses: home_records
WITH gaps AS (
    SELECT
        *,
        created_at > lag(created_at) OVER (PARTITION BY locationid ORDER BY created_at)
            + INTERVAL 30 MINUTE AS after_gap
    FROM home_records
)
SELECT
    locationid,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    count(DISTINCT id) AS runs,
    count(DISTINCT id) FILTER (status <> 'succeeded') AS failed_runs,
    flatten(list(triggers)).list_distinct().list_sort() AS triggers
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY locationid ORDER BY created_at) AS session
    FROM gaps
)
GROUP BY locationid, session
HAVING runs >= 3
