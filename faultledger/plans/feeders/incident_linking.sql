WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS outage FROM outages WHERE edb IS NOT NULL
), links AS MATERIALIZED (
    SELECT a.outage, b.outage AS other
    FROM numbered AS a JOIN numbered AS b USING (edb, interruption_identifier)
    WHERE interruption_identifier <> 'TBA'
    UNION
    SELECT a.outage, b.outage
    FROM numbered AS a JOIN numbered AS b USING (edb, feeder_id)
    WHERE a.start_datetime < b.end_datetime AND b.start_datetime < a.end_datetime
), reached AS (
    SELECT outage, outage AS other FROM numbered
    UNION
    SELECT reached.outage, links.other FROM reached JOIN links ON links.outage = reached.other
)
SELECT edb,
    min(start_datetime) AS first_start,
    max(end_datetime) AS last_end,
    count(*) AS outages,
    count(DISTINCT feeder_id) AS feeders,
    coalesce(sum(saidi_value), 0) AS total_saidi
FROM numbered JOIN (SELECT outage, min(other) AS incident FROM reached GROUP BY outage) USING (outage)
GROUP BY edb, incident
