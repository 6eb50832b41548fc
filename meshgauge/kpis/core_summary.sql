-- uses: numbered_runs, flat_pairs
WITH pairs AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY source_hour, optimizationid, nodemac, freqband) AS on_band,
        bool_or(is_extender AND planned.is_link)
            OVER (PARTITION BY source_hour, optimizationid, nodemac) AS has_parent
    FROM flat_pairs JOIN numbered_runs USING (row_no)
)
SELECT
    optimizationid, node_count, timewindow, status, optimizationtype, partnerid, dfsstate,
    regulatory_domain, triggers, solver_version, app_version, solver_runtime, optimizer_e2e_runtime,
    0 AS topology_change_succeeded,
    0 AS topology_change_failed,
    list(now.firmware).list_distinct().list_sort() AS device_firmwareversion,
    list(if(now.claims_gateway AND NOT now.is_pod, now.model, NULL)).list_distinct().list_sort()
        AS gateway_model,
    list(if(NOT now.claims_gateway, now.model, NULL)).list_distinct().list_sort() AS extender_model,
    list(if(planned.is_link, freqband, NULL)).list_distinct().list_sort() AS bhtype,
    bool_or(retuned AND freqband = '5G')::INT AS channelchange5g,
    bool_or(retuned AND freqband = '5GL')::INT AS channelchange5gl,
    bool_or(retuned AND freqband = '5GU')::INT AS channelchange5gu,
    bool_or(retuned AND freqband = '6G')::INT AS channelchange6g,
    bool_or(retuned AND freqband = '2.4G')::INT AS channelchange24g,
    bool_or(retuned)::INT AS channelchangeall,
    count(*) FILTER (planned.is_dormant) AS dormantall,
    count(*) FILTER (planned.is_dormant AND freqband = '5G') AS dormant5g,
    count(*) FILTER (planned.is_dormant AND freqband = '5GL') AS dormant5gl,
    count(*) FILTER (planned.is_dormant AND freqband = '5GU') AS dormant5gu,
    count(*) FILTER (planned.is_dormant AND freqband = '6G') AS dormant6g,
    count(*) FILTER (planned.is_dormant AND freqband = '24G') AS dormant24g,
    count(*) FILTER (planned.is_link AND freqband = '5G') AS bhrecomm5g,
    count(*) FILTER (planned.is_link AND freqband = '5GU') AS bhrecomm5gu,
    count(*) FILTER (planned.is_link AND freqband = '5GL') AS bhrecomm5gl,
    count(*) FILTER (planned.is_link AND freqband = '6G') AS bhrecomm6g,
    count(*) FILTER (planned.is_link AND freqband = '2.4G') AS bhrecomm24g,
    count(*) FILTER (planned.is_link AND freqband <> '') AS bhrecomm,
    count(DISTINCT pairs.nodemac) FILTER (is_extender AND NOT has_parent) AS islanded_nodes,
    count(*) FILTER (unchecked) AS dfsbadrecomm,
    count(*) FILTER (mismatched) AS bhmismatch,
    sum(on_band)::BIGINT AS bandcount,
    sum(pairs.fhvaps)::BIGINT AS fhvaps,
    list(pairs.nodemac).list_distinct().list_sort() AS nodemac,
    source_hour
FROM pairs
GROUP BY ALL
