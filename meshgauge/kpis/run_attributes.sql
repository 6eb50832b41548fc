-- uses: numbered_runs
SELECT * EXCLUDE (row_no) FROM numbered_runs
