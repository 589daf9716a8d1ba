SELECT medallion, count(*) AS n_gaps, count(*) FILTER (idle_ms < 0) AS n_overlaps,
    n_overlaps / n_gaps AS overlap_share
FROM $idle_gaps
GROUP BY medallion
HAVING overlap_share >= 0.1
