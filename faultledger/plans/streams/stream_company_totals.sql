SELECT edb, total_saidi, total_saifi, total_events, unplanned_events, latest_start, saidi_rank FROM companies
