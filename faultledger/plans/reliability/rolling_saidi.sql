WITH totals AS (
    SELECT edb, date_trunc('month', start_utc) AS first_day, sum(saidi_value) AS saidi
    FROM faults WHERE edb IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT edb,
        unnest((SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH) FROM totals))
            AS first_day
    FROM (SELECT DISTINCT edb FROM totals)
), filled AS (
    SELECT edb, first_day, coalesce(saidi, 0) AS monthly_saidi FROM grid LEFT JOIN totals USING (edb, first_day)
)
SELECT edb, strftime(first_day, '%Y-%m') AS month, monthly_saidi,
    CASE WHEN count(*) OVER twelve = 12 THEN sum(monthly_saidi) OVER twelve END AS trailing_12_saidi,
    sum(monthly_saidi) OVER (PARTITION BY edb, year(first_day + INTERVAL 9 MONTH) ORDER BY first_day)
        AS year_to_date_saidi
FROM filled
WINDOW twelve AS (PARTITION BY edb ORDER BY first_day ROWS 11 PRECEDING)
