SELECT 'interruptions' AS dataset,
    count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE interruptions))::INT AS column_count,
    count(DISTINCT edb) AS companies,
    coalesce(array_to_string(list_sort(list_distinct(list(disc_yr))), ','), '') AS years,
    count(*) - (SELECT count(*) FROM counted) AS duplicate_rows
FROM interruptions
UNION ALL
SELECT 'disclosures',
    count(*),
    (SELECT count(*) FROM (DESCRIBE disclosures))::INT,
    count(DISTINCT edb),
    coalesce(array_to_string(list_sort(list_distinct(list(disc_yr))), ','), ''),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM submissions))
FROM disclosures
