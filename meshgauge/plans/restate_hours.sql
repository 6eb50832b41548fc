-- uses: core_summary, respelled_summary
SELECT * FROM respelled_summary WHERE source_hour BETWEEN '2025-03-01 00' AND '2025-03-02 23'
UNION ALL
SELECT * FROM core_summary WHERE source_hour NOT BETWEEN '2025-03-01 00' AND '2025-03-02 23'
