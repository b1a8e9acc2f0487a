SELECT edb, cause_normalised,
    count(*) AS count,
    row_number() OVER (PARTITION BY edb ORDER BY count(*) DESC, cause_normalised) AS row_order
FROM company_faults
GROUP BY edb, cause_normalised
QUALIFY row_order <= 3
