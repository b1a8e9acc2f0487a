WITH moments AS (
    SELECT m.edb, m.month, m.start_datetime,
        count(*) AS open_faults, sum(coalesce(f.customers_interrupted, 0)) AS customers
    FROM (SELECT DISTINCT edb, month, start_datetime FROM faults) AS m
    JOIN faults AS f
        ON f.edb = m.edb AND f.start_datetime <= m.start_datetime AND m.start_datetime < f.end_datetime
    GROUP BY m.edb, m.month, m.start_datetime
)
SELECT edb, month,
    max(open_faults) AS peak_faults,
    first(start_datetime ORDER BY open_faults DESC, start_datetime) AS peak_at,
    max(customers)::BIGINT AS peak_customers
FROM moments
GROUP BY edb, month
