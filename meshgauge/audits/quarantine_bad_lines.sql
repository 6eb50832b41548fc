-- uses: located_lines
SELECT
    path,
    line_no,
    CASE
        WHEN slot IS NULL THEN 'stray_file'
        WHEN object IS NULL THEN 'malformed'
        WHEN json_type(object, '$.topology') NOT IN ('NULL', 'ARRAY')
            OR json_type(object, '$.optimizedTopology') NOT IN ('NULL', 'ARRAY')
            OR json_type(object, '$.triggers') NOT IN ('NULL', 'ARRAY')
            OR json_type(object, '$.nol') NOT IN ('NULL', 'ARRAY')
            OR json_type(object, '$.nodes') NOT IN ('NULL', 'OBJECT')
            OR json_type(object, '$.info') NOT IN ('NULL', 'OBJECT')
            OR json_type(object, '$.locationProfile') NOT IN ('NULL', 'OBJECT') THEN 'wrong_type'
        WHEN coalesce(json_extract_string(object, '$.id'), '') = '' THEN 'no_id'
    END AS reason,
    payload
FROM located_lines
WHERE NOT blank AND reason IS NOT NULL
