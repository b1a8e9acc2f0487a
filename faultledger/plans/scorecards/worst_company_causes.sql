SELECT edb, cause_normalised, event_count, total_saidi, cause_share,
    round_even(round(1000 * cause_share) / 10, 0)::INT || '%' AS share_label
FROM causes
WHERE edb = (SELECT edb FROM companies WHERE row_order = 1)
