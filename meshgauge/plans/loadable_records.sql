-- The landed records that the batch load stages.
-- uses: landed_records, ingest_cursor
SELECT *
FROM landed_records
WHERE NOT slot_is_staged
    AND slot[1:10] BETWEEN '2025-02-27' AND '2025-03-06'
    AND slot[1:10] >= (SELECT coalesce((cursor_day - 1)::VARCHAR, '') FROM ingest_cursor)
