WITH recent AS (SELECT * FROM change_outcomes WHERE dt >= '2025-03-05')
SELECT * FROM (WITH change_outcomes AS (FROM recent) FROM ${flagged_summary})
