WITH counts AS (
    SELECT edb, reporting_year + later AS reporting_year, cause_normalised,
        count(*) FILTER (later = 0) AS now, count(*) FILTER (later = 1) AS earlier
    FROM company_faults, (VALUES (0), (1)) AS years(later) GROUP BY 1, 2, 3
), gains AS (
    SELECT *,
        (sum(now) OVER year)::BIGINT AS size,
        (sum(earlier) OVER year)::BIGINT AS faults_before,
        now / size - earlier / faults_before AS gain,
        (now + earlier) / (size + faults_before) AS pooled
    FROM counts WINDOW year AS (PARTITION BY edb, reporting_year) QUALIFY size > 0 AND faults_before > 0
), tested AS (
    SELECT edb, reporting_year, faults_before, size,
        sum(greatest(gain, 0)) AS shift,
        first(cause_normalised ORDER BY gain DESC, cause_normalised) FILTER (gain > 0) AS rising_cause,
        sum((now - size * pooled) ^ 2 / (size * pooled)
            + (earlier - faults_before * pooled) ^ 2 / (faults_before * pooled)) AS chi_squared,
        nullif(count(*) - 1, 0) AS degrees
    FROM gains GROUP BY edb, reporting_year, faults_before, size
)
SELECT edb, tested.reporting_year, previous.days AS days_before, present.days AS days_covered, faults_before,
    size AS faults, shift, rising_cause,
    previous.is_full AND present.is_full AND degrees IS NOT NULL
        AND chi_squared > degrees * (1 - 2 / 9 / degrees + 2.326347874 * sqrt(2 / 9 / degrees)) ^ 3 AS is_significant
FROM tested
JOIN coverage AS present ON present.reporting_year = tested.reporting_year
JOIN coverage AS previous ON previous.reporting_year = tested.reporting_year - 1
