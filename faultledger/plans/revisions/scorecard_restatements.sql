WITH totals AS (
    SELECT snapshot_no, snapshot_date, edb, round_even(round(100 * coalesce(sum(saidi_value), 0), 7), 0) AS units
    FROM snapshot_outages WHERE edb IS NOT NULL GROUP BY snapshot_no, snapshot_date, edb
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY snapshot_no ORDER BY units DESC) AS saidi_rank FROM totals
)
SELECT later.snapshot_date, later.edb,
    later.units / 100 AS total_saidi,
    later.saidi_rank,
    (later.units - earlier.units) / 100 AS saidi_change,
    later.saidi_rank - earlier.saidi_rank AS rank_change
FROM ranked AS later
LEFT JOIN ranked AS earlier ON earlier.edb = later.edb AND earlier.snapshot_no = later.snapshot_no - 1
