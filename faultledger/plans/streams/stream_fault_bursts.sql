SELECT edb, subnetwork,
    to_timestamp(epoch(date_trunc('hour', start_utc)) - 3600 * hours_back) AS period_start,
    count(DISTINCT feeder_id) AS feeders,
    count(*) AS faults,
    coalesce(sum(customers_interrupted), 0)::BIGINT AS customers_interrupted
FROM (SELECT *, unnest([0, 1, 2]) AS hours_back FROM faults WHERE edb IS NOT NULL AND subnetwork IS NOT NULL)
GROUP BY edb, subnetwork, period_start
HAVING feeders >= 2
