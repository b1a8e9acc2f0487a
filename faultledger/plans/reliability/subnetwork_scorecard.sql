WITH cells AS (
    SELECT edb, subnetwork, cause_normalised,
        count(*) AS outages, count(*) FILTER (is_unplanned) AS faults, coalesce(sum(saidi_value), 0) AS saidi
    FROM categorised WHERE edb IS NOT NULL GROUP BY edb, subnetwork, cause_normalised
)
SELECT edb, subnetwork,
    sum(outages)::BIGINT AS outages,
    sum(saidi) AS total_saidi,
    sum(saidi) / nullif(sum(sum(saidi)) OVER (PARTITION BY edb), 0) AS company_share,
    rank() OVER (PARTITION BY edb ORDER BY sum(outages) DESC) AS outage_rank,
    first(cause_normalised ORDER BY faults DESC, cause_normalised) FILTER (faults > 0) AS top_cause
FROM cells
GROUP BY edb, subnetwork
