-- The core summary with both spellings of 2.4 GHz as one band. Rows are summarized once with each
-- spelling standing for both, told apart by a prefix on the year. The undotted spelling supplies
-- dormant24g, the dotted one everything else.
WITH respelled AS (
    SELECT
        * EXCLUDE (topology, optimizedtopology) REPLACE (spelling || '/' || year AS year),
        [
            struct_update(node, wifiConfig := [
                struct_update(r, freqBand := if(r.freqBand IN ('24G', '2.4G'), spelling, r.freqBand))
                FOR r IN node.wifiConfig
            ])
            FOR node IN COLUMNS('.*topology')
        ] AS "\0"
    FROM (SELECT *, unnest(['2.4G', '24G']) AS spelling FROM staged_runs)
),
twice AS (WITH staged_runs AS (FROM respelled) FROM ${core_summary})
SELECT * REPLACE (
    max(dormant24g) OVER (
        PARTITION BY split_part(source_hour, '/', 2), optimizationid, node_count, timewindow,
            status, optimizationtype, partnerid, dfsstate, regulatory_domain, triggers,
            solver_version, app_version, solver_runtime, optimizer_e2e_runtime
    ) AS dormant24g,
    split_part(source_hour, '/', 2) AS source_hour
)
FROM twice
QUALIFY twice.source_hour LIKE '2.4G/%'
