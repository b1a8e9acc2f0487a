WITH totals AS (
    SELECT edb, cause_normalised, sum(saidi_value) AS saidi FROM categorised WHERE edb IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT edb, unnest((SELECT list(DISTINCT cause_normalised) FROM totals)) AS cause_normalised
    FROM (SELECT DISTINCT edb FROM totals)
)
SELECT edb, cause_normalised,
    coalesce(saidi, 0) AS company_saidi,
    avg(coalesce(saidi, 0)) OVER (PARTITION BY cause_normalised) AS industry_avg_saidi,
    company_saidi - industry_avg_saidi AS saidi_gap
FROM grid LEFT JOIN totals USING (edb, cause_normalised)
