-- The staged rows, numbered, with their times and the settings that most statements need.
SELECT
    *,
    row_number() OVER () AS row_no,
    id AS optimizationid,
    make_date(year::INT, month::INT, day::INT) AS source_day,
    format('{}-{}-{} {}', year, month, day, hour) AS source_hour,
    format('{}-{}-{} {}:{}', year, month, day, hour, minute) AS slot,
    replace(createdat, 'T', ' ')[1:13] AS timewindow,
    CASE
        WHEN regexp_full_match(
            createdat,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-][01]\d:[0-5]\d)'
        ) THEN try_cast(createdat AS TIMESTAMPTZ)
    END AS created_at,
    locationprofile.features.partnerId AS partnerid,
    locationprofile.features.dfsMode AS dfsstate,
    locationprofile.region AS regulatory_domain,
    cardinality(nodes)::INT AS node_count,
    CASE
        WHEN isfinite(try_cast(info.optimizer_e2e_runtime AS DOUBLE))
        THEN try_cast(info.optimizer_e2e_runtime AS DOUBLE)
    END AS optimizer_e2e_runtime
FROM staged_runs
