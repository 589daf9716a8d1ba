SELECT window_start, rank,
    printf('(%d.0%d.0%d.0%d.0,%d)',
        start_cell_y, start_cell_x, ending_cell_y, ending_cell_x, n_trips) AS report_line,
    strftime(window_start + INTERVAL 30 MINUTE, '%a %b %d %H:%M:%S UTC %Y') AS window_label
FROM $top_routes
