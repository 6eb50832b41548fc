-- uses: reconcile_outcomes, pending_hours
SELECT *
FROM reconcile_outcomes
WHERE source_hour IN (SELECT source_hour FROM pending_hours WHERE pending)
