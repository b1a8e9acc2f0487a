-- A value is wrapped in a list so that null counts as one of the distinct values.
SELECT edb, interruption_identifier,
    count(*) AS distinct_rows,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [disc_yr]) > 1 THEN 'disc_yr' END,
        CASE WHEN count(DISTINCT [start_datetime]) > 1 THEN 'start_datetime' END,
        CASE WHEN count(DISTINCT [end_datetime]) > 1 THEN 'end_datetime' END,
        CASE WHEN count(DISTINCT [planned_or_unplanned]) > 1 THEN 'planned_or_unplanned' END,
        CASE WHEN count(DISTINCT [cause]) > 1 THEN 'cause' END,
        CASE WHEN count(DISTINCT [saidi_value]) > 1 THEN 'saidi_value' END,
        CASE WHEN count(DISTINCT [saifi_value]) > 1 THEN 'saifi_value' END,
        CASE WHEN count(DISTINCT [subnetwork]) > 1 THEN 'subnetwork' END,
        CASE WHEN count(DISTINCT [explanation]) > 1 THEN 'explanation' END,
        CASE WHEN count(DISTINCT [feeder_id]) > 1 THEN 'feeder_id' END,
        CASE WHEN count(DISTINCT [customers_interrupted]) > 1 THEN 'customers_interrupted' END
    ) AS differing_columns,
    min(start_datetime) AS first_start,
    max(end_datetime) AS last_end
FROM counted
WHERE edb IS NOT NULL AND interruption_identifier IS NOT NULL
GROUP BY edb, interruption_identifier
HAVING count(*) > 1
