-- uses: staged_records, flat_pairs
SELECT
    optimizationid,
    source_hour,
    nodemac,
    freqband,
    fhvaps,
    if(planned.is_link, freqband, NULL) AS bhtype,
    planned.is_dormant::INT AS dormant,
    retuned::INT AS channelchange,
    unchecked::INT AS dfsbadrecomm,
    mismatched::INT AS bhmismatch
FROM flat_pairs JOIN staged_records USING (row_no)
