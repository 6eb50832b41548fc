-- The rows in each part of the four stored tables.
-- uses: staged_records, core_summary, selection_cube, build_filter_options
SELECT 'staging' AS table_name, slot AS bucket, count(*) AS n FROM staged_records GROUP BY slot
UNION ALL SELECT 'summary', source_hour, count(*) FROM core_summary GROUP BY source_hour
UNION ALL SELECT 'selections', partnerid, count(*) FROM selection_cube GROUP BY partnerid
UNION ALL SELECT 'filters', dimension, count(*) FROM build_filter_options GROUP BY dimension
