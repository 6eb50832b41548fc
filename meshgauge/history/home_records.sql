-- The staged rows that have a home, a run id and a creation time.
-- uses: staged_records
SELECT * FROM staged_records WHERE locationid IS NOT NULL AND id IS NOT NULL AND created_at IS NOT NULL
