-- uses: staged_records, flat_pairs
SELECT
    grouping(partnerid, regulatory_domain, dfsstate)::INT AS rolled_up,
    partnerid,
    regulatory_domain,
    dfsstate,
    count(*) AS row_count,
    count(DISTINCT id) AS runs,
    count(DISTINCT locationid) AS homes,
    len(list_distinct(flatten(list(list_transform(topology, lambda node: node.id))))) AS devices,
    count(DISTINCT id) FILTER (row_no IN (SELECT row_no FROM flat_pairs WHERE retuned)) AS changed_runs
FROM staged_records
GROUP BY CUBE (partnerid, regulatory_domain, dfsstate)
HAVING row_count > 0
