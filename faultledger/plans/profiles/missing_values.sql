SELECT name AS column_name, value AS missing
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM records) ON COLUMNS(*))
WHERE value > 0
