WITH counts AS (
    SELECT 'interruptions' AS dataset, *
    FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM records) ON COLUMNS(*))
    UNION ALL
    SELECT 'disclosures', *
    FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM submissions) ON COLUMNS(*))
), layout AS (
    SELECT 'interruptions' AS dataset, column_name AS name, column_type, row_number() OVER () AS ordinal
    FROM (DESCRIBE interruptions)
    UNION ALL
    SELECT 'disclosures', column_name, column_type, row_number() OVER () FROM (DESCRIBE disclosures)
)
SELECT dataset, name AS column_name, ordinal::INT AS ordinal,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
        ELSE lower(column_type)
    END AS data_type,
    value AS distinct_values
FROM counts JOIN layout USING (dataset, name)
