WITH major AS (
    SELECT edb, event_date FROM days JOIN thresholds USING (edb) WHERE saidi > threshold
), years AS (
    SELECT company_faults.edb, reporting_year,
        count(DISTINCT event_date) AS major_days,
        coalesce(sum(saidi_value) FILTER (event_date IS NULL), 0) AS normalised_saidi,
        coalesce(sum(saifi_value) FILTER (event_date IS NULL), 0) AS normalised_saifi
    FROM company_faults LEFT JOIN major ON major.edb = company_faults.edb AND event_date = start_utc::DATE
    GROUP BY 1, 2
), strictest AS (
    SELECT edb, reporting_year,
        min(saidi_limit) FILTER (saidi_limit::VARCHAR NOT LIKE '%nan') AS saidi_limit,
        min(saifi_limit) FILTER (saifi_limit::VARCHAR NOT LIKE '%nan') AS saifi_limit
    FROM reliability_limits GROUP BY edb, reporting_year
)
SELECT *,
    coalesce(round(normalised_saidi, 10) > saidi_limit, false) AS saidi_breach,
    coalesce(round(normalised_saifi, 10) > saifi_limit, false) AS saifi_breach
FROM years JOIN strictest USING (edb, reporting_year)
WHERE saidi_breach OR saifi_breach
