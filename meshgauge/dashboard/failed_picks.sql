-- For every view and summary row, the dimensions whose pick the row fails.
-- uses: summary_values
SELECT
    view_id,
    run_no,
    coalesce(
        list(dimension) FILTER (pick IS DISTINCT FROM 'All' AND list_position(run_values, pick) IS NULL),
        []
    ) AS failed
FROM (FROM dashboard_views UNPIVOT INCLUDE NULLS (pick FOR dimension IN (COLUMNS(* EXCLUDE (view_id)))))
JOIN summary_values USING (dimension)
GROUP BY ALL
