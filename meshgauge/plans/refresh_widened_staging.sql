-- uses: staged_records, landed_records
WITH wide AS (
    SELECT * REPLACE (from_json(object -> 'info', replace(
        '{"optimizer_e2e_runtime": "VARCHAR",
          "cluster_0": $c, "cluster_1": $c, "cluster_2": $c, "cluster_3": $c,
          "cluster_4": $c, "cluster_5": $c, "cluster_6": $c, "cluster_7": $c,
          "cluster_8": $c, "cluster_9": $c, "cluster_10": $c, "cluster_11": $c,
          "cluster_12": $c, "cluster_13": $c, "cluster_14": $c, "cluster_15": $c}',
        '$c',
        '{"solver_version": "VARCHAR", "app_version": "VARCHAR", "ap_list": ["VARCHAR"],
          "solver_runtime": ["VARCHAR"]}'
    )) AS info)
    FROM landed_records
),
earlier AS (FROM wide WHERE NOT file_is_staged AND slot < '2025-03-06 06:00'),
loaded AS (SELECT slot FROM staged_records UNION SELECT slot FROM earlier),
later AS (
    FROM wide
    WHERE slot[1:10] = '2025-03-06'
        AND slot NOT IN (FROM loaded)
        AND NOT EXISTS (FROM loaded WHERE slot >= '2025-03-07 23:45')
),
enlarged AS (
    FROM staged_runs
    UNION ALL BY NAME SELECT * EXCLUDE (slot) FROM (FROM earlier UNION ALL FROM later)
)
SELECT * FROM (WITH staged_runs AS (FROM enlarged) FROM ${refresh_kpi_tables})
