SELECT edb, total_saidi, total_saifi, total_events, unplanned_events, avg_duration_minutes,
    median_duration_minutes, unplanned_rate, industry_avg_saidi, saidi_vs_avg, saidi_rank
FROM companies
