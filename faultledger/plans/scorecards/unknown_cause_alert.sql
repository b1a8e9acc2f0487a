SELECT edb, cause_share AS unknown_share
FROM causes
WHERE edb = (SELECT edb FROM companies WHERE row_order = 1)
    AND cause_normalised = 'Unknown' AND cause_share > 0.10
