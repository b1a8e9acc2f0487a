SELECT * EXCLUDE (snapshot_date, snapshot_no), 'COMCOM' AS source, snapshot_date
FROM snapshots
WHERE snapshot_date = DATE '2026-06-09'
