-- The landed lines with their slot (null outside slot files) and, if they are JSON objects, as such.
SELECT
    path,
    line_no,
    payload,
    unnest(part),
    CASE
        WHEN part.minute IN ('00', '15', '30', '45') AND part.hour < '24'
            AND part.filename[1] NOT IN ('_', '.')
            AND try_cast(concat_ws('-', part.year, part.month, part.day) AS DATE) IS NOT NULL
        THEN format('{}-{}-{} {}:{}', part.year, part.month, part.day, part.hour, part.minute)
    END AS slot,
    trim(payload, ' ' || chr(9)) = '' AS blank,
    CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS object
FROM (
    SELECT *, regexp_extract(
        path,
        '^year=(\d{4})/month=(\d\d)/day=(\d\d)/hour=(\d\d)/minute=(\d\d)/([^/]+)$',
        ['year', 'month', 'day', 'hour', 'minute', 'filename']
    ) AS part
    FROM landing_lines
)
