WITH winners AS (
    SELECT category,
        regexp_replace(lower(alias), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS folded
    FROM alias_edits
    WHERE alias IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY edited_at DESC NULLS LAST, category NULLS LAST) = 1
)
SELECT cause_normalised AS old_category,
    CASE WHEN folded IS NULL THEN cause_normalised ELSE coalesce(category, 'Unknown') END AS new_category,
    count(*) AS row_count,
    coalesce(sum(saidi_value), 0) AS total_saidi
FROM categorised LEFT JOIN winners ON folded = spelling
GROUP BY old_category, new_category
