-- uses: staged_records, loadable_records
SELECT
    slot,
    filename,
    count(*) AS row_count,
    count(DISTINCT id) AS run_ids,
    coalesce(sum(proposed), 0)::BIGINT AS proposed_nodes,
    is_new
FROM (
    SELECT slot, filename, id, len(optimizedtopology) AS proposed, false AS is_new FROM staged_records
    UNION ALL
    SELECT slot, filename, id, len(optimizedtopology), true FROM loadable_records
)
GROUP BY ALL
