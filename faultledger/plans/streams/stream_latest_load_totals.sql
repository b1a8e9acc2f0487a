WITH newest AS (
    SELECT *, epoch_us(end_datetime) - epoch_us(start_datetime) > 300000 AS is_valid
    FROM (SELECT DISTINCT * FROM loads WHERE edb IS NOT NULL)
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY edb)
)
SELECT edb, ingested_at,
    count(*) FILTER (is_valid) AS clean_rows,
    round_even(round(100 * coalesce(sum(saidi_value) FILTER (is_valid), 0), 7), 0) / 100 AS total_saidi
FROM newest
GROUP BY edb, ingested_at
