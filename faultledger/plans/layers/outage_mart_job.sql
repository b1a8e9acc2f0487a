WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS outage_no FROM categorised
), known AS (
    SELECT outage_no, lower(measure_name) AS measure, amount
    FROM numbered JOIN submissions USING (edb, feeder_id)
    WHERE submitted_at <= start_datetime AND submissions.disc_yr IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY outage_no, measure ORDER BY submissions.disc_yr DESC, submitted_at DESC, amount DESC
    ) = 1
)
SELECT edb, interruption_identifier, feeder_id, start_datetime, saidi_value, cause_normalised,
    max(amount) FILTER (measure = 'customers') AS customers,
    max(amount) FILTER (measure = 'line_km') AS line_km,
    max(amount) FILTER (measure = 'asset_age_years') AS asset_age_years
FROM numbered LEFT JOIN known USING (outage_no)
GROUP BY outage_no, 1, 2, 3, 4, 5, 6
