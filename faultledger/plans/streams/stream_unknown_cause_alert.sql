SELECT edb, month,
    count(*) AS faults,
    count(*) FILTER (cause_normalised = 'Unknown') AS unknown_faults,
    round_even(1000 * unknown_faults / count(*), 0) / 1000 AS unknown_share
FROM company_faults
GROUP BY edb, month
HAVING unknown_share > 0.10
