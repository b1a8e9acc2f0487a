SELECT edb,
    coalesce(sum(saidi_value * copies), 0) AS raw_saidi,
    coalesce(sum(saidi_value * (copies - 1)), 0) AS duplicate_saidi,
    coalesce(sum(saidi_value) FILTER (NOT is_valid), 0) AS invalid_saidi,
    coalesce(sum(saidi_value) FILTER (is_valid AND is_unplanned), 0) AS unplanned_saidi,
    coalesce(sum(saidi_value) FILTER (is_valid AND NOT is_unplanned), 0) AS other_saidi
FROM described
WHERE edb IS NOT NULL
GROUP BY edb
