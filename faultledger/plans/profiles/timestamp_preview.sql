SELECT start_datetime, end_datetime
FROM records
ORDER BY start_datetime NULLS LAST, end_datetime NULLS LAST
LIMIT 3
