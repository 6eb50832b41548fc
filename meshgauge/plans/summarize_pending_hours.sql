-- uses: core_summary, pending_hours
SELECT * FROM core_summary WHERE source_hour IN (SELECT source_hour FROM pending_hours WHERE pending)
