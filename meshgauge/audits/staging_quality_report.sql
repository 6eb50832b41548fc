-- uses: staged_records, flat_radios, flat_pairs
SELECT source_day, check_name, count(*) AS row_count, count(*) FILTER (fails) AS failing_rows
FROM (
    SELECT
        source_day,
        id IS NULL AS no_id,
        created_at IS NULL AS no_creation_time,
        partnerid IS NULL AS no_partner,
        triggers IS NULL AS null_triggers,
        row_no NOT IN (SELECT row_no FROM flat_pairs) AS no_radio_pair,
        coalesce(optimizer_e2e_runtime, -1) < 0 AS bad_runtime,
        node_count <> len(topology) AS node_count_off,
        row_no IN (
            SELECT row_no FROM flat_radios GROUP BY row_no, side, node_pos, freqband HAVING count(freqband) > 1
        ) AS repeated_band
    FROM staged_records
) UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE (source_day))))
GROUP BY ALL
