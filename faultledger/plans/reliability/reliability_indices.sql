SELECT edb, reporting_year,
    sum(saidi_value) AS saidi,
    sum(saifi_value) AS saifi,
    sum(saidi_value) FILTER (saifi_value IS NOT NULL)
        / nullif(sum(saifi_value) FILTER (saidi_value IS NOT NULL), 0) AS caidi,
    min(days) AS days_covered,
    1 - saidi / (1440 * days_covered) AS asai
FROM outages JOIN coverage USING (reporting_year)
WHERE edb IS NOT NULL
GROUP BY edb, reporting_year
