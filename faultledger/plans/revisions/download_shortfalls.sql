WITH sizes AS (
    SELECT ingested_at, edb, count(*) AS size FROM loads WHERE edb IS NOT NULL GROUP BY ingested_at, edb
), steps AS (
    SELECT ingested_at, lag(ingested_at) OVER (ORDER BY ingested_at) AS previous_at FROM loads GROUP BY ingested_at
)
SELECT steps.ingested_at, earlier.edb, earlier.size AS rows_before, coalesce(later.size, 0) AS rows_after
FROM steps
JOIN sizes AS earlier ON earlier.ingested_at = steps.previous_at
LEFT JOIN sizes AS later ON later.ingested_at = steps.ingested_at AND later.edb = earlier.edb
WHERE 2 * rows_after < rows_before
