WITH marked AS (
    SELECT edb, feeder_id, start_datetime, end_datetime,
        (start_datetime <= max(end_datetime) OVER (
            PARTITION BY edb, feeder_id ORDER BY start_datetime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) IS NOT TRUE AS opens
    FROM outages WHERE edb IS NOT NULL AND feeder_id IS NOT NULL
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY edb, feeder_id ORDER BY start_datetime) AS spell FROM marked
)
SELECT edb, feeder_id,
    min(start_datetime) AS spell_start,
    max(end_datetime) AS spell_end,
    count(*) AS outages,
    (epoch_us(spell_end) - epoch_us(spell_start)) / 60e6 AS spell_minutes
FROM numbered
GROUP BY edb, feeder_id, spell
