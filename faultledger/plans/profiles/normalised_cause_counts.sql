SELECT cause_normalised,
    count(*) AS row_count,
    row_number() OVER (ORDER BY count(*) DESC, cause_normalised) AS row_order
FROM categorised
GROUP BY cause_normalised
