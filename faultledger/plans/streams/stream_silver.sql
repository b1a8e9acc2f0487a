SELECT edb, interruption_identifier, start_datetime, end_datetime, saidi_value,
    duration_minutes, cause_normalised, is_unplanned
FROM categorised
