SELECT month, total_events, total_saidi, avg_duration_minutes, companies_affected
FROM months
WHERE month BETWEEN '2024-04' AND '2025-03'
