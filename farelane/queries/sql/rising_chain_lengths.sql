WITH RECURSIVE links AS MATERIALIZED $successors,
walk (seq, chain_length, last_seq, successor) AS (
    SELECT seq, 1, seq, successor FROM links
    UNION ALL
    SELECT walk.seq, chain_length + 1, links.seq, links.successor
    FROM walk JOIN links ON links.seq = walk.successor
)
SELECT seq, chain_length, last_seq FROM walk WHERE successor IS NULL
