SELECT edb, cause_normalised, event_count, total_saidi, avg_duration_minutes, cause_rank, total_unplanned,
    cause_share
FROM causes
