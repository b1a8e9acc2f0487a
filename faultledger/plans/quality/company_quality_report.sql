WITH checked AS (
    SELECT edb, copies,
        interruption_identifier IS NULL OR interruption_identifier = '' AS no_identifier,
        NOT is_valid AS bad_duration,
        saidi_value IS NULL AS no_saidi,
        (saidi_value < 0) IS TRUE AS below_zero,
        (lower(planned_or_unplanned) IN ('planned', 'unplanned')) IS NOT TRUE AS bad_label,
        (disc_yr <> reporting_year) IS TRUE AS bad_year
    FROM described
)
SELECT edb,
    sum(copies)::BIGINT AS raw_rows,
    sum(copies - 1)::BIGINT AS duplicate_rows,
    count(*) FILTER (no_identifier) AS missing_identifier,
    count(*) FILTER (bad_duration) AS invalid_duration,
    count(*) FILTER (no_saidi) AS missing_saidi,
    count(*) FILTER (below_zero) AS negative_saidi,
    count(*) FILTER (bad_label) AS odd_label,
    count(*) FILTER (bad_year) AS wrong_year,
    count(*) FILTER (NOT (no_identifier OR bad_duration OR no_saidi OR below_zero OR bad_label OR bad_year))
        AS passing_rows
FROM checked
GROUP BY edb
