-- The fewest hops, at least one, from each proposed node to each node upstream of it.
-- uses: staged_records, flat_radios, backhaul_vertices
WITH RECURSIVE edges AS (
    SELECT DISTINCT run.optimizationid, radio.nodemac, radio.parentid, parent.size
    FROM flat_radios radio
    JOIN staged_records run USING (row_no)
    JOIN (SELECT *, count(*) OVER (PARTITION BY optimizationid) AS size FROM backhaul_vertices) parent
        ON parent.optimizationid = run.optimizationid AND parent.nodemac = radio.parentid
    WHERE side = 'proposed' AND is_link AND radio.nodemac IS NOT NULL
),
walks AS (
    SELECT optimizationid, nodemac, parentid AS upstream, 1 AS hops FROM edges
    UNION
    SELECT walks.optimizationid, walks.nodemac, edges.parentid, hops + 1
    FROM walks
    JOIN edges ON edges.optimizationid = walks.optimizationid AND edges.nodemac = upstream
    WHERE hops < size
)
SELECT optimizationid, nodemac, upstream, min(hops) AS hops FROM walks GROUP BY ALL
