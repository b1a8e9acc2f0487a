WITH poor AS (
    SELECT edb, disc_yr, feeder_id, true AS is_poor
    FROM faults GROUP BY edb, disc_yr, feeder_id HAVING count(DISTINCT start_datetime) >= 5
)
SELECT edb, disc_yr,
    sum(amount) AS customers,
    count(is_poor) AS poor_feeders,
    coalesce(sum(amount) FILTER (is_poor), 0) AS worst_served,
    worst_served / customers AS worst_served_share
FROM figures LEFT JOIN poor USING (edb, disc_yr, feeder_id)
WHERE measure = 'customers' AND amount > 0 GROUP BY edb, disc_yr
