SELECT *, implied_customers / customers AS base_ratio
FROM (
    SELECT edb, disc_yr, sum(amount) AS customers
    FROM figures WHERE measure = 'customers' AND amount > 0 GROUP BY edb, disc_yr
) JOIN (
    SELECT edb, disc_yr, sum(customers_interrupted) / sum(saifi_value) AS implied_customers
    FROM outages WHERE customers_interrupted > 0 AND saifi_value > 0 GROUP BY edb, disc_yr
) USING (edb, disc_yr)
