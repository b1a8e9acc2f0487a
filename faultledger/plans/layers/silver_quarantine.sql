SELECT edb, disc_yr, interruption_identifier, start_datetime, end_datetime, planned_or_unplanned, cause,
    saidi_value, saifi_value, subnetwork, explanation, feeder_id, customers_interrupted,
    CASE
        WHEN start_datetime IS NULL OR end_datetime IS NULL THEN 'missing_time'
        WHEN end_datetime < start_datetime THEN 'end_before_start'
        ELSE 'zero_duration'
    END AS reason,
    copies
FROM described
WHERE NOT is_valid
