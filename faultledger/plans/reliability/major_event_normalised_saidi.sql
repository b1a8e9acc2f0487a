SELECT edb, threshold,
    count(*) FILTER (saidi > threshold) AS major_days,
    sum(saidi) AS total_saidi,
    coalesce(sum(saidi) FILTER (saidi > threshold), 0) AS major_saidi,
    coalesce(sum(saidi) FILTER ((saidi > threshold) IS NOT TRUE), 0) AS normalised_saidi
FROM days LEFT JOIN thresholds USING (edb)
GROUP BY edb, threshold
