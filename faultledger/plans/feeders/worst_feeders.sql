SELECT *, row_number() OVER (PARTITION BY edb ORDER BY total_saidi DESC, feeder_id) AS row_order
FROM (
    SELECT edb, feeder_id,
        count(*) AS faults,
        coalesce(sum(saidi_value), 0) AS total_saidi,
        coalesce(sum(customers_interrupted), 0)::BIGINT AS customers_interrupted
    FROM faults WHERE edb IS NOT NULL AND feeder_id IS NOT NULL GROUP BY edb, feeder_id
)
QUALIFY row_order <= 10
