SELECT edb, feeder_id,
    a.interruption_identifier AS identifier_a,
    b.interruption_identifier AS identifier_b,
    min(abs(epoch_us(a.start_datetime) - epoch_us(b.start_datetime))) / 1e6 AS start_gap_seconds
FROM outages AS a JOIN outages AS b USING (edb, feeder_id)
WHERE a.interruption_identifier < b.interruption_identifier
    AND abs(epoch_us(a.start_datetime) - epoch_us(b.start_datetime)) <= 120e6
    AND abs(epoch_us(a.end_datetime) - epoch_us(b.end_datetime)) <= 120e6
GROUP BY ALL
