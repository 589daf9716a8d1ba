SELECT row_number() OVER (
        ORDER BY n_trips DESC, start_cell_x, start_cell_y, ending_cell_x, ending_cell_y,
            dropoff_datetime, seq
    )::INT AS rank,
    seq, dropoff_datetime, start_cell_x, start_cell_y, ending_cell_x, ending_cell_y, n_trips
FROM $route_counts_trailing JOIN trips USING (seq)
QUALIFY rank <= 10
