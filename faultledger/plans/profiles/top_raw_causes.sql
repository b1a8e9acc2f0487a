SELECT cause, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, cause) AS row_order
FROM records
WHERE cause IS NOT NULL
GROUP BY cause
QUALIFY row_order <= 10
