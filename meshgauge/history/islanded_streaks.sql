-- uses: staged_records, flat_pairs
WITH observed AS (
    SELECT
        nodemac,
        created_at,
        bool_or(planned.is_link) AS linked,
        sum(linked::INT) OVER (PARTITION BY nodemac ORDER BY created_at) AS links_so_far,
        max(created_at) OVER (PARTITION BY nodemac) AS last_seen
    FROM flat_pairs JOIN staged_records USING (row_no)
    WHERE is_extender AND created_at IS NOT NULL
    GROUP BY nodemac, created_at
)
SELECT
    nodemac,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    count(*) AS observations,
    bool_or(created_at = last_seen) AS ongoing
FROM observed
WHERE NOT linked
GROUP BY nodemac, links_so_far
HAVING observations >= 3
