WITH filed AS (
    SELECT edb, disc_yr, count(*) AS row_count, list_distinct(list(feeder_id)) AS feeders
    FROM interruptions WHERE edb IS NOT NULL AND disc_yr IS NOT NULL GROUP BY edb, disc_yr
), disclosed AS (
    SELECT edb, disc_yr, count(*) AS row_count, list_distinct(list(feeder_id)) AS feeders
    FROM disclosures WHERE edb IS NOT NULL AND disc_yr IS NOT NULL GROUP BY edb, disc_yr
)
SELECT edb, disc_yr,
    coalesce(f.row_count, 0) AS interruption_rows,
    coalesce(d.row_count, 0) AS disclosure_rows,
    CASE
        WHEN d.row_count IS NULL THEN 'interruptions_only'
        WHEN f.row_count IS NULL THEN 'disclosures_only'
        ELSE 'both'
    END AS status,
    list_unique(list_concat(f.feeders, d.feeders))::BIGINT - coalesce(len(d.feeders), 0) AS undisclosed_feeders,
    list_unique(list_concat(f.feeders, d.feeders))::BIGINT - coalesce(len(f.feeders), 0) AS quiet_feeders
FROM filed AS f FULL JOIN disclosed AS d USING (edb, disc_yr)
