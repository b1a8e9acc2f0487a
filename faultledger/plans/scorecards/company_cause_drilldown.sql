SELECT cause_normalised, event_count, cause_share, total_saidi FROM causes WHERE edb = 'Brindlemere Lines'
