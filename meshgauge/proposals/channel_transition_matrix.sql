-- uses: staged_records, flat_pairs
SELECT *, radios / sum(radios) OVER (PARTITION BY regulatory_domain, freqband, from_channel) AS share
FROM (
    SELECT
        regulatory_domain,
        freqband,
        now.channel AS from_channel,
        planned.channel AS to_channel,
        count(*) AS radios,
        count(*) FILTER (now.channelwidth <> planned.channelwidth) AS width_changes
    FROM flat_pairs JOIN staged_records USING (row_no)
    WHERE now.channel IS NOT NULL AND planned.channel IS NOT NULL
    GROUP BY ALL
)
