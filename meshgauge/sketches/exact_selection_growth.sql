-- The exact numbers of filter combinations that the growth sketches estimate.
-- uses: core_summary
WITH runs AS (SELECT *, source_hour[1:10]::DATE AS source_day FROM core_summary),
seen AS (
    SELECT DISTINCT source_day, [a, b, c, d, e, f, g, h, i, j, k, l, m] AS combination
    FROM
        (FROM runs WHERE triggers IS NOT NULL),
        unnest(gateway_model || ['All']) ta(a),
        unnest(extender_model || ['All']) tb(b),
        unnest([node_count::VARCHAR, 'All']) tc(c),
        unnest([optimizationtype, 'All']) td(d),
        unnest([partnerid, 'All']) te(e),
        unnest([dfsstate, 'All']) tf(f),
        unnest([regulatory_domain, 'All']) tg(g),
        unnest(triggers || ['All']) th(h),
        unnest(device_firmwareversion || ['All']) ti(i),
        unnest([app_version, 'All']) tj(j),
        unnest([solver_version, 'All']) tk(k),
        unnest(bhtype || ['All']) tl(l),
        unnest([status, 'All']) tm(m)
),
first_seen AS (SELECT min(source_day) AS source_day FROM seen GROUP BY combination)
SELECT
    source_day,
    count(*) AS summary_rows,
    (SELECT count(*) FROM seen WHERE seen.source_day = runs.source_day) AS on_day,
    (SELECT count(*) FROM first_seen WHERE first_seen.source_day <= runs.source_day) AS in_total
FROM runs
GROUP BY source_day
