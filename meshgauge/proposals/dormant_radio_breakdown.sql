-- uses: staged_records, flat_pairs
SELECT
    locationprofile.features.powerManagement.mode AS power_mode,
    now.model,
    if(now.freqband = '24G', '2.4G', now.freqband) AS freqband,
    count(*) AS radios,
    count(*) FILTER (now.is_dormant) AS dormant_now,
    count(*) FILTER (planned.is_dormant) AS dormant_proposed,
    count(*) FILTER (planned.is_dormant > now.is_dormant) AS put_to_sleep,
    count(*) FILTER (planned.is_dormant < now.is_dormant) AS woken
FROM flat_pairs JOIN staged_records USING (row_no)
GROUP BY ALL
