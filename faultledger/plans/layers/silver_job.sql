SELECT edb, disc_yr, interruption_identifier, start_datetime, end_datetime, planned_or_unplanned, cause,
    saidi_value, saifi_value, subnetwork, explanation, feeder_id, customers_interrupted,
    TIMESTAMPTZ '2026-06-09 00:00:00+00' AS ingested_at,
    'COMCOM' AS source,
    duration_minutes, cause_normalised, is_unplanned
FROM categorised
