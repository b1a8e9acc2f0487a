SELECT 'bronze_interruptions' AS table_name, count(*) AS row_count FROM interruptions
UNION ALL SELECT 'bronze_disclosures', count(*) FROM disclosures
UNION ALL SELECT 'silver_interruptions', count(*) FROM outages
UNION ALL SELECT 'company_performance', count(*) FROM companies
UNION ALL SELECT 'cause_breakdown', count(*) FROM causes
UNION ALL SELECT 'monthly_trend', count(*) FROM months WHERE month BETWEEN '2024-04' AND '2025-03'
