WITH links AS $successors
SELECT a.seq AS first_seq, c.successor AS last_seq, a.start_cell_x, a.start_cell_y
FROM links a JOIN links b ON b.seq = a.successor JOIN links c ON c.seq = b.successor
WHERE c.successor IS NOT NULL
