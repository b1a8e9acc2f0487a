WITH totals AS (
    SELECT edb, round_even(round(100 * coalesce(sum(saidi_value), 0), 7), 0) AS units
    FROM records WHERE edb IS NOT NULL GROUP BY edb
)
SELECT count(*) AS companies,
    avg(units) / 100 AS industry_avg_saidi,
    last(edb ORDER BY units DESC, edb) AS best_edb,
    min(units) / 100 AS best_saidi,
    first(edb ORDER BY units DESC, edb) AS worst_edb,
    max(units) / 100 AS worst_saidi,
    count(*) FILTER (units > (SELECT avg(units) FROM totals)) AS above_average,
    count(*) FILTER (units <= (SELECT avg(units) FROM totals)) AS below_average
FROM totals
HAVING count(*) > 0
