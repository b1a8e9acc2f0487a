WITH matched AS (
    SELECT edb, month, start_utc,
        (
            SELECT make_timestamp(epoch_us(min(filed_at))) FROM interruption_filings AS receipt
            WHERE receipt.edb = outages.edb AND receipt.start_datetime = outages.start_datetime
                AND receipt.interruption_identifier IS NOT DISTINCT FROM outages.interruption_identifier
                AND receipt.feeder_id IS NOT DISTINCT FROM outages.feeder_id AND filed_at >= receipt.start_datetime
        ) AS filed_utc
    FROM outages WHERE edb IS NOT NULL
), filed AS (
    SELECT edb, month,
        (epoch_us(filed_utc) - epoch_us(start_utc)) / 3600e6 AS hours,
        date_diff('month', start_utc, filed_utc) AS lag,
        date_diff('month', start_utc, DATE '2025-05-01') AS age
    FROM matched
), filing_months AS (
    SELECT edb, month, age,
        count(hours) AS filed_rows,
        count(*) - count(hours) AS unmatched_rows,
        quantile_cont(hours, 0.5) AS median_delay_hours,
        quantile_cont(hours, 0.9) AS p90_delay_hours,
        avg((lag >= age)::INT) AS outstanding_share
    FROM filed GROUP BY edb, month, age
)
SELECT * EXCLUDE (age),
    (
        SELECT avg((lag >= filing_months.age)::INT) FROM filed
        WHERE filed.edb = filing_months.edb AND filed.age > 12 AND lag < filed.age
    ) AS expected_outstanding_share
FROM filing_months
