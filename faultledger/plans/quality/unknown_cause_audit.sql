SELECT edb,
    count(*) AS faults,
    count(*) FILTER (cause IS NULL) AS missing_cause,
    count(*) FILTER (spelling IN (SELECT alias FROM cause_aliases WHERE category = 'Unknown'))
        AS declared_unknown,
    count(*) FILTER (cause IS NOT NULL AND spelling NOT IN (SELECT alias FROM cause_aliases)) AS unlisted_cause,
    round_even(1000 * count(*) FILTER (cause_normalised = 'Unknown') / count(*), 0) / 1000 AS unknown_share,
    unknown_share > 0.10 AS alert
FROM company_faults
GROUP BY edb
