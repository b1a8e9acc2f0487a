WITH cells AS (
    SELECT (SELECT max(snapshot_no) FROM calendar) - snapshot_no AS age,
        edb,
        strftime(make_timestamp(epoch_us(start_datetime)), '%Y-%m') AS month,
        count(*) AS row_count,
        coalesce(sum(saidi_value), 0) AS total_saidi,
        list_sort(list((
            disc_yr, interruption_identifier, start_datetime, end_datetime, planned_or_unplanned, cause,
            saidi_value, saifi_value, subnetwork, explanation, feeder_id, customers_interrupted
        ))) AS content
    FROM snapshot_outages WHERE edb IS NOT NULL GROUP BY snapshot_no, edb, month
)
SELECT edb, month,
    CASE
        WHEN earlier.content IS NULL THEN 'insert'
        WHEN latest.content IS NULL THEN 'delete'
        WHEN latest.content IS NOT DISTINCT FROM earlier.content THEN 'keep'
        ELSE 'update'
    END AS action,
    latest.row_count, latest.total_saidi
FROM (SELECT * FROM cells WHERE age = 0) AS latest
FULL JOIN (SELECT * FROM cells WHERE age = 1) AS earlier USING (edb, month)
