-- uses: staged_records, flat_nodes
WITH observed AS (
    SELECT nodemac, created_at, max(firmware) AS firmware
    FROM flat_nodes JOIN staged_records USING (row_no)
    WHERE side = 'current' AND nodemac IS NOT NULL AND firmware IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY nodemac ORDER BY created_at)
            - row_number() OVER (PARTITION BY nodemac, firmware ORDER BY created_at) AS island
    FROM observed
)
SELECT
    nodemac,
    (row_number() OVER in_order)::INT AS period_no,
    firmware,
    count(*) AS observations,
    min(created_at) AS valid_from,
    lead(min(created_at)) OVER in_order AS valid_to,
    island > min(island) OVER (PARTITION BY nodemac, firmware) AS is_return
FROM islands
GROUP BY nodemac, firmware, island
WINDOW in_order AS (PARTITION BY nodemac ORDER BY min(created_at))
