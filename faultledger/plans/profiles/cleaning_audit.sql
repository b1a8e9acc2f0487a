SELECT (SELECT count(*) FROM records) AS raw_rows,
    (SELECT count(*) FROM records) - count(*) AS duplicates_removed,
    count(*) FILTER (NOT is_valid) AS invalid_removed,
    count(*) FILTER (is_valid) AS silver_rows
FROM described
