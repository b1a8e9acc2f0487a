WITH named AS (
    SELECT *, regexp_replace(lower(edb), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS folded,
        CASE WHEN duration_minutes <= 10000 THEN hundredths END AS plausible
    FROM outages WHERE edb IS NOT NULL
), usual AS (
    SELECT DISTINCT ON (folded) folded, edb FROM named GROUP BY folded, edb ORDER BY count(*) DESC, edb
), timed AS (
    SELECT *, coalesce(plausible, avg(plausible) OVER (PARTITION BY folded), avg(plausible) OVER (), 0) AS assumed
    FROM named
), merged AS (
    SELECT folded,
        round_even(round(100 * coalesce(sum(saidi_value), 0), 7), 0) AS filed,
        round_even(round(coalesce(sum(saifi_value * assumed) FILTER (saidi_value IS NULL), 0), 7), 0) AS estimated,
        count(*) FILTER (saidi_value IS NULL AND saifi_value IS NULL) AS unrated_outages,
        count(saifi_value) FILTER (saidi_value IS NULL AND plausible IS NULL) AS implausible_outages
    FROM timed GROUP BY folded
)
SELECT edb, companies.saidi_rank AS filed_rank, filed / 100 AS filed_saidi, estimated / 100 AS estimated_saidi,
    unrated_outages, implausible_outages,
    (filed + estimated) / 100 AS total_saidi,
    rank() OVER (ORDER BY filed + estimated DESC) AS saidi_rank
FROM merged JOIN usual USING (folded) JOIN companies USING (edb)
