SELECT month, company_events AS events, total_saidi, avg_duration_minutes AS avg_duration FROM months
