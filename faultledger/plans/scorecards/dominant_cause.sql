SELECT edb, cause_normalised, cause_share, total_saidi,
    format(
        'At {} the leading cause of faults is {}, with {} of them and {:,.2f} SAIDI minutes.',
        edb, cause_normalised, coalesce(format('{:.1f}%', 100 * cause_share), 'an unknown share'), total_saidi
    ) AS insight
FROM causes
WHERE edb = (SELECT edb FROM companies WHERE row_order = 1)
ORDER BY cause_share DESC, cause_normalised
LIMIT 1
