-- uses: staged_records, flat_nodes, flat_radios
WITH lone_nodes AS (
    SELECT row_no, nodemac, NULL AS freqband, min(side) AS side
    FROM flat_nodes
    GROUP BY row_no, nodemac
    HAVING count(DISTINCT flat_nodes.side) = 1
),
lone_radios AS (
    SELECT row_no, nodemac, freqband, min(side) AS side
    FROM flat_radios ANTI JOIN lone_nodes USING (row_no, nodemac)
    WHERE freqband IS NOT NULL
    GROUP BY row_no, nodemac, freqband
    HAVING count(DISTINCT flat_radios.side) = 1
)
SELECT DISTINCT optimizationid, nodemac, freqband, side
FROM (FROM lone_radios UNION ALL FROM lone_nodes) JOIN staged_records USING (row_no)
WHERE nodemac IS NOT NULL AND len(topology) > 0 AND len(optimizedtopology) > 0
