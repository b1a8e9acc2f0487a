SELECT count(*) AS companies,
    any_value(industry_avg_saidi) AS industry_avg_saidi,
    last(edb ORDER BY row_order) AS best_edb,
    abs(last(saidi_vs_avg ORDER BY row_order)) AS best_gap,
    first(edb ORDER BY row_order) AS worst_edb,
    first(saidi_vs_avg ORDER BY row_order) AS worst_gap
FROM companies
HAVING count(*) > 0
