-- Patterns grow by one item at a time, each carrying the list of the summary rows that have it.
-- uses: summary_values
WITH RECURSIVE items AS (
    SELECT DISTINCT
        run_no,
        islanded_nodes + dfsbadrecomm + bhmismatch > 0 AS faulty,
        dimension,
        dimension || '=' || unnest(run_values) AS item
    FROM summary_values
),
overall AS (
    SELECT list(run_no) AS members, count(*) AS runs, count(*) FILTER (faulty) AS faulty_runs
    FROM items
    WHERE dimension = 'status'
),
frequent AS (
    SELECT []::VARCHAR[] AS pattern, '' AS last_dimension, members, runs, faulty_runs FROM overall
    UNION ALL
    SELECT pattern || [item], dimension, list(run_no), count(*), count(*) FILTER (faulty) AS support
    FROM (SELECT pattern, last_dimension, unnest(members) AS run_no FROM frequent)
    JOIN items USING (run_no)
    WHERE dimension > last_dimension AND item IS NOT NULL
    GROUP BY pattern, item, dimension
    HAVING support >= 5 AND 100 * support >= (SELECT runs FROM overall)
)
SELECT
    list_sort(child.pattern) AS pattern,
    child.runs,
    child.faulty_runs,
    child.faulty_runs / child.runs / (SELECT faulty_runs / runs FROM overall) AS lift
FROM (SELECT pattern, runs, faulty_runs, unnest(pattern) AS removed FROM frequent) child
JOIN frequent parent ON parent.pattern = list_filter(child.pattern, lambda item: item <> removed)
WHERE 2 * child.faulty_runs * (SELECT runs FROM overall)
    >= 3 * child.runs * (SELECT faulty_runs FROM overall)
GROUP BY child.pattern, child.runs, child.faulty_runs
HAVING bool_and(child.faulty_runs * parent.runs > parent.faulty_runs * child.runs)
