-- uses: staged_records, flat_pairs
WITH attempts AS (FROM change_outcomes WHERE source_type = 'MESH'),
successes AS (FROM attempts WHERE topology_change_status = 'succeeded'),
runs AS (
    SELECT
        partnerid,
        id,
        bool_or(len(optimizedtopology) > 0) AS has_proposal,
        bool_or(row_no IN (SELECT row_no FROM flat_pairs WHERE retuned)) AS has_change,
        id IN (SELECT optimizationid FROM attempts) AS has_attempt,
        id IN (SELECT optimizationid FROM successes) AS has_success,
        (SELECT epoch_us(min(reported_at)) FROM successes s WHERE s.optimizationid = id)
            - epoch_us(min(created_at)) AS delay
    FROM staged_records
    WHERE id IS NOT NULL
    GROUP BY partnerid, id
)
SELECT
    partnerid,
    count(*) AS runs,
    count(*) FILTER (has_proposal) AS proposed,
    count(*) FILTER (has_proposal AND has_change) AS changed,
    count(*) FILTER (has_proposal AND has_change AND has_attempt) AS attempted,
    count(*) FILTER (has_proposal AND has_change AND has_success) AS applied,
    avg(delay) FILTER (has_change AND delay >= 0) / 1e6 AS avg_seconds_to_apply
FROM runs
GROUP BY partnerid
