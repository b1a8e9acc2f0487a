-- DuckDB counts edits in bytes, so the letters of each pair are first renamed to single-byte ones.
WITH unlisted AS (
    SELECT spelling, sum(copies)::BIGINT AS row_count, count(DISTINCT edb) AS companies
    FROM described
    WHERE spelling <> '' AND spelling NOT IN (SELECT alias FROM cause_aliases)
    GROUP BY spelling
), compared AS (
    SELECT spelling, alias, category,
        list_aggregate(list_distinct(string_split(spelling || alias, '')), 'string_agg', '') AS letters,
        list_aggregate([chr(code::INT) FOR code IN range(1, 128)], 'string_agg', '') AS single_bytes,
        levenshtein(translate(spelling, letters, single_bytes), translate(alias, letters, single_bytes)) AS edits
    FROM unlisted JOIN cause_aliases ON abs(length(spelling) - length(alias)) <= 3
), nearest AS (
    SELECT * FROM compared WHERE edits <= 3
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY edits, alias) = 1
)
SELECT spelling, row_count, companies,
    alias AS nearest_alias, edits::INT AS edit_distance, category AS suggested_category
FROM unlisted LEFT JOIN nearest USING (spelling)
