WITH served AS (
    SELECT edb, disc_yr, sum(amount) AS customers
    FROM figures WHERE measure = 'customers' AND amount > 0 GROUP BY edb, disc_yr
), filed AS (
    SELECT edb, disc_yr, coalesce(sum(saidi_value), 0) AS total_saidi FROM outages GROUP BY edb, disc_yr
)
SELECT edb, disc_yr, customers, total_saidi,
    sum(total_saidi * customers) OVER same_year / sum(customers) OVER same_year AS weighted_avg_saidi,
    total_saidi - weighted_avg_saidi AS saidi_vs_weighted
FROM served JOIN filed USING (edb, disc_yr)
WINDOW same_year AS (PARTITION BY disc_yr)
