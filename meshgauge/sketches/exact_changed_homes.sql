-- The exact counts that the daily and weekly sketches of changed homes estimate.
-- uses: staged_records, flat_pairs
SELECT
    partnerid,
    source_day,
    len(homes) AS changed_rows,
    len(list_distinct(homes)) AS homes_day,
    len(list_distinct(flatten(list(homes) OVER week))) AS homes_week
FROM (
    SELECT partnerid, source_day, list(locationid) AS homes
    FROM staged_records
    WHERE locationid IS NOT NULL AND row_no IN (SELECT row_no FROM flat_pairs WHERE retuned)
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY partnerid ORDER BY source_day RANGE INTERVAL 6 DAY PRECEDING)
