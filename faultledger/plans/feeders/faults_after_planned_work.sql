WITH works AS (
    SELECT edb, feeder_id, end_datetime AS work_end FROM outages WHERE lower(planned_or_unplanned) = 'planned'
)
SELECT f.edb, f.feeder_id, interruption_identifier, start_datetime, work_end,
    (epoch_us(start_datetime) - epoch_us(work_end)) / 3600e6 AS hours_since_work
FROM faults AS f
ASOF JOIN works AS w ON f.edb = w.edb AND f.feeder_id = w.feeder_id AND start_datetime >= work_end
WHERE hours_since_work <= 168
