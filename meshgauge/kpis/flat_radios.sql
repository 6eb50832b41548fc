-- One row per radio of either topology, with its node.
-- uses: flat_nodes
SELECT
    * EXCLUDE (radio),
    radio.freqBand AS freqband,
    radio.channel,
    radio.channelWidth AS channelwidth,
    radio.parentId AS parentid,
    radio.parentVapType AS parentvaptype,
    radio.region,
    radio.vaps,
    coalesce(radio.parentId <> '', false) AS is_link,
    coalesce(
        radio.parentId = '' AND list_filter(radio.vaps, lambda v: v IS NOT NULL) IN ([], ['']), false
    ) AS is_dormant
FROM (
    SELECT * EXCLUDE (radios), unnest(range(len(radios)))::INT AS radio_pos, unnest(radios) AS radio
    FROM flat_nodes
)
