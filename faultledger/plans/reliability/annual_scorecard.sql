WITH years AS (
    SELECT edb, reporting_year,
        count(interruption_identifier) AS total_events,
        round_even(round(100 * coalesce(sum(saidi_value), 0), 7), 0) / 100 AS total_saidi,
        round_even(round(100 * coalesce(sum(saifi_value), 0), 7), 0) / 100 AS total_saifi,
        round_even(round(100 * coalesce(sum(saidi_value) FILTER (is_unplanned), 0), 7), 0) / 100
            AS unplanned_saidi
    FROM outages WHERE edb IS NOT NULL GROUP BY edb, reporting_year
)
SELECT later.*,
    rank() OVER (PARTITION BY later.reporting_year ORDER BY later.total_saidi DESC) AS saidi_rank,
    round(later.total_saidi - earlier.total_saidi, 2) AS saidi_change
FROM years AS later
LEFT JOIN years AS earlier ON earlier.edb = later.edb AND earlier.reporting_year = later.reporting_year - 1
