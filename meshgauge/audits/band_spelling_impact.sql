-- uses: core_summary, respelled_summary
SELECT
    source_hour[1:10]::DATE AS source_day,
    kpi,
    coalesce(sum(amount) FILTER (NOT merged), 0)::BIGINT AS as_stored,
    coalesce(sum(amount) FILTER (merged), 0)::BIGINT AS if_merged,
    if_merged - as_stored AS difference
FROM (SELECT *, false AS merged FROM core_summary UNION ALL SELECT *, true FROM respelled_summary)
UNPIVOT (amount FOR kpi IN (
    channelchange24g, dormant24g, bhrecomm24g, channelchangeall, dormantall, bhrecomm,
    islanded_nodes, bhmismatch, bandcount
))
GROUP BY source_day, kpi
