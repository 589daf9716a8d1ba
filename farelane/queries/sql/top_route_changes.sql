WITH lists AS $top_routes,
before AS (SELECT * REPLACE (window_start + INTERVAL 30 MINUTE AS window_start) FROM lists)
SELECT window_start, start_cell_x, start_cell_y, ending_cell_x, ending_cell_y,
    before.rank AS old_rank, lists.rank AS new_rank,
    CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'moved' END
        AS change
FROM lists
FULL JOIN before USING (window_start, start_cell_x, start_cell_y, ending_cell_x, ending_cell_y)
WHERE old_rank IS DISTINCT FROM new_rank AND window_start <= (SELECT max(window_start) FROM lists)
