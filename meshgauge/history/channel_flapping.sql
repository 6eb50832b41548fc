-- uses: staged_records, flat_radios
WITH observed AS (
    SELECT nodemac, freqband, created_at, max(channel) AS channel
    FROM flat_radios JOIN staged_records USING (row_no)
    WHERE side = 'proposed' AND (nodemac || freqband || channel) IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
),
switched AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY nodemac, freqband) AS observations,
        lag(channel) OVER (PARTITION BY nodemac, freqband ORDER BY created_at) AS left_channel
    FROM observed
    QUALIFY left_channel <> channel
)
SELECT nodemac, freqband, observations, count(*) AS switches, count(*) FILTER (is_flap) AS flaps
FROM (
    SELECT
        *,
        channel = lag(left_channel) OVER in_order
            AND created_at <= lag(created_at) OVER in_order + INTERVAL 24 HOUR AS is_flap
    FROM switched
    WINDOW in_order AS (PARTITION BY nodemac, freqband ORDER BY created_at)
)
GROUP BY ALL
HAVING flaps > 0
