-- uses: staged_records, flat_pairs
SELECT
    source_hour,
    optimizationid,
    nodemac,
    count(*) AS radio_pairs,
    min(freqband) AS first_band,
    sum(on_band)::BIGINT AS bandcount,
    bool_or(is_extender AND planned.is_link) AS has_parent,
    bool_or(is_extender) AND NOT has_parent AS islanded
FROM (
    SELECT *, count(*) OVER (PARTITION BY source_hour, optimizationid, nodemac, freqband) AS on_band
    FROM flat_pairs JOIN staged_records USING (row_no)
)
GROUP BY source_hour, optimizationid, nodemac
