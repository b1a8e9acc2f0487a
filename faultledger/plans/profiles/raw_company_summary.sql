SELECT *, row_number() OVER (ORDER BY total_saidi_2025 DESC, edb) AS row_order
FROM (
    SELECT edb,
        round_even(round(100 * coalesce(sum(saidi_value), 0), 7), 0) / 100 AS total_saidi_2025,
        round_even(1000 * count(*) FILTER (planned_or_unplanned = 'Unplanned') / count(*), 0) / 1000
            AS unplanned_rate,
        count(*) AS event_count
    FROM records WHERE edb IS NOT NULL GROUP BY edb
)
