WITH contents AS (
    SELECT snapshot_no, edb, interruption_identifier,
        list_sort(list(DISTINCT (
            disc_yr, start_datetime, end_datetime, planned_or_unplanned, cause, saidi_value, saifi_value,
            subnetwork, explanation, feeder_id, customers_interrupted
        ))) AS content
    FROM snapshots
    WHERE edb IS NOT NULL AND interruption_identifier IS NOT NULL
    GROUP BY snapshot_no, edb, interruption_identifier
), previous AS (
    SELECT * REPLACE (snapshot_no + 1 AS snapshot_no) FROM contents
)
SELECT snapshot_date, edb, interruption_identifier,
    CASE WHEN p.content IS NULL THEN 'added' WHEN c.content IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    coalesce(len(p.content), 0) AS rows_before,
    coalesce(len(c.content), 0) AS rows_after
FROM contents AS c
FULL JOIN previous AS p USING (snapshot_no, edb, interruption_identifier)
JOIN calendar USING (snapshot_no)
WHERE snapshot_no > 1 AND c.content IS DISTINCT FROM p.content
