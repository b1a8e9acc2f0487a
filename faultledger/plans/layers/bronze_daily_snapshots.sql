SELECT snapshot_date, ingested_at,
    count(*) AS row_count,
    count(DISTINCT edb) AS companies,
    coalesce(sum(saidi_value), 0) AS total_saidi
FROM snapshots
GROUP BY snapshot_date, ingested_at
