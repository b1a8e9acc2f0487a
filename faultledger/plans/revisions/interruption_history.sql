WITH sightings AS (
    SELECT DISTINCT snapshot_no, snapshot_date,
        struct_pack(
            edb, disc_yr, interruption_identifier, start_datetime, end_datetime, planned_or_unplanned, cause,
            saidi_value, saifi_value, subnetwork, explanation, feeder_id, customers_interrupted
        ) AS record
    FROM snapshots
), runs AS (
    SELECT record, min(snapshot_date) AS valid_from, max(snapshot_no) + 1 AS snapshot_no
    FROM (
        SELECT *, snapshot_no - row_number() OVER (PARTITION BY record ORDER BY snapshot_no) AS run
        FROM sightings
    )
    GROUP BY record, run
)
SELECT record.edb, record.interruption_identifier, record.start_datetime, record.end_datetime, record.cause,
    record.saidi_value, valid_from, snapshot_date AS valid_to
FROM runs LEFT JOIN calendar USING (snapshot_no)
