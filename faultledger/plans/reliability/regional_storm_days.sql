SELECT event_date,
    count(*) AS companies,
    avg(saidi) AS mean_saidi,
    first(edb ORDER BY saidi DESC, edb) AS worst_edb,
    max(saidi) AS worst_saidi
FROM days JOIN thresholds USING (edb)
WHERE saidi > threshold
GROUP BY event_date
HAVING count(*) >= 2
