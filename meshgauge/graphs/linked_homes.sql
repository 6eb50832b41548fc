-- uses: staged_records, flat_nodes
WITH RECURSIVE holdings AS (
    SELECT DISTINCT locationid, nodemac
    FROM flat_nodes JOIN staged_records USING (row_no)
    WHERE side = 'current'
),
ties AS (
    SELECT one.locationid AS home, other.locationid AS neighbour, nodemac
    FROM holdings one JOIN holdings other USING (nodemac)
    WHERE one.locationid <> other.locationid
),
reached AS (
    SELECT locationid, locationid AS home FROM staged_records WHERE locationid IS NOT NULL
    UNION
    SELECT locationid, neighbour FROM reached JOIN ties USING (home)
)
SELECT
    locationid,
    min(home) AS group_id,
    count(*) AS group_homes,
    (SELECT count(DISTINCT nodemac) FROM ties WHERE ties.home = locationid) AS shared_nodes
FROM reached
GROUP BY locationid
