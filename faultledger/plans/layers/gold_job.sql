SELECT 'company_performance' AS table_name, edb AS row_key, total_events AS events,
    total_saidi, avg_duration_minutes
FROM companies
UNION ALL
SELECT 'cause_breakdown', edb || '|' || cause_normalised, event_count, total_saidi, avg_duration_minutes
FROM causes
UNION ALL
SELECT 'monthly_trend', month, total_events, total_saidi, avg_duration_minutes
FROM months WHERE month BETWEEN '2024-04' AND '2025-03'
