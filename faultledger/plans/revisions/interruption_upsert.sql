SELECT edb, interruption_identifier, start_datetime, end_datetime, cause, saidi_value, feeder_id, ingested_at
FROM (SELECT DISTINCT * FROM loads WHERE edb IS NOT NULL AND interruption_identifier IS NOT NULL)
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY edb, interruption_identifier)
