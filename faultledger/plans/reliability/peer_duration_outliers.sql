WITH fences AS (
    SELECT edb, cause_normalised,
        4 * quantile_cont(hundredths, 0.75) - 3 * quantile_cont(hundredths, 0.25) AS fence
    FROM company_faults GROUP BY edb, cause_normalised HAVING count(*) >= 20
)
SELECT edb, cause_normalised, interruption_identifier, start_datetime, duration_minutes,
    fence / 100 AS fence_minutes
FROM company_faults JOIN fences USING (edb, cause_normalised)
WHERE hundredths > fence
