SELECT edb, total_saidi, total_events, unplanned_rate, saidi_vs_avg, saidi_rank,
    CASE WHEN saidi_vs_avg > 0 THEN 'Worse than average' ELSE 'Better than average' END AS performance,
    row_order
FROM companies
