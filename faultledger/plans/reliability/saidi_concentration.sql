WITH ordered AS (
    SELECT edb, saidi_value,
        sum(saidi_value) OVER (PARTITION BY edb ORDER BY saidi_value DESC ROWS UNBOUNDED PRECEDING)
            / sum(saidi_value) OVER (PARTITION BY edb) AS share_so_far
    FROM outages WHERE edb IS NOT NULL AND saidi_value > 0
)
SELECT edb,
    count(*) AS outages,
    sum(saidi_value) AS total_saidi,
    1 + count(*) FILTER (round(share_so_far, 12) < 0.5) AS outages_for_50,
    1 + count(*) FILTER (round(share_so_far, 12) < 0.8) AS outages_for_80,
    max(saidi_value) / sum(saidi_value) AS largest_share
FROM ordered
GROUP BY edb
