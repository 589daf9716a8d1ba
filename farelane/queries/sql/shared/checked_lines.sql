-- Reads `texts`, with one `line` per row.
SELECT *, len(f)::INT AS n_fields,
    CASE WHEN len(f) = 17 THEN list_filter(range(1, 18), lambda i: CASE
        WHEN i IN (1, 2, 11) THEN false
        WHEN i IN (3, 4) THEN f[i] LIKE '0000%' OR f[i] IS DISTINCT FROM
            strftime(try_strptime(f[i], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            OR length(f[i]) != 19
        ELSE NOT regexp_full_match(f[i], '-?[0-9]+([.][0-9]+)?')
    END)[1]::INT END AS bad_field
FROM (SELECT *, string_split(line, ',') AS f FROM texts)
