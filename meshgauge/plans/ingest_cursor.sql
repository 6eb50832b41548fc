-- uses: staged_records
SELECT
    max(slot) AS newest_slot,
    count(*) AS newest_rows,
    (strptime(newest_slot, '%Y-%m-%d %H:%M') + INTERVAL 15 MINUTE)::DATE AS cursor_day,
    (DATE '2025-03-06' - cursor_day)::INT AS days_behind
FROM staged_records
WHERE slot = (SELECT max(slot) FROM staged_records)
