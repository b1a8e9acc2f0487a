-- The terms in which the other statements are written. Sums are rounded as
-- round_even(round(100 * x, 7), 0) / 100: the inner round removes floating-point noise around a half.
-- NaN is recognised by its text, because DuckDB can optimise isnan away on a Parquet scan.
WITH records AS (
    SELECT * REPLACE (
        CASE WHEN saidi_value::VARCHAR NOT LIKE '%nan' THEN saidi_value END AS saidi_value,
        CASE WHEN saifi_value::VARCHAR NOT LIKE '%nan' THEN saifi_value END AS saifi_value
    )
    FROM interruptions
), counted AS (
    SELECT *, count(*) AS copies FROM records GROUP BY ALL
), described AS (
    SELECT *,
        round_even((epoch_us(end_datetime) - epoch_us(start_datetime)) / 600000, 0)::BIGINT AS hundredths,
        hundredths / 100 AS duration_minutes,
        coalesce(hundredths > 0, false) AS is_valid,
        coalesce(lower(planned_or_unplanned) = 'unplanned', false) AS is_unplanned,
        make_timestamp(epoch_us(start_datetime)) AS start_utc,
        strftime(start_utc, '%Y-%m') AS month,
        year(start_utc + INTERVAL 9 MONTH)::INT AS reporting_year,
        regexp_replace(lower(cause), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS spelling
    FROM counted
), outages AS (
    SELECT * FROM described WHERE is_valid
), faults AS (
    SELECT * FROM outages WHERE is_unplanned
), categorised AS (
    SELECT outages.*, coalesce(category, 'Unknown') AS cause_normalised
    FROM outages LEFT JOIN cause_aliases ON alias = spelling
), company_faults AS (
    SELECT * FROM categorised WHERE is_unplanned AND edb IS NOT NULL
), coverage AS (
    SELECT year(day + INTERVAL 9 MONTH)::INT AS reporting_year, count(*) AS days, days >= 330 AS is_full
    FROM (
        SELECT unnest(generate_series(min(start_utc)::DATE, max(start_utc)::DATE, INTERVAL 1 DAY)) AS day
        FROM outages WHERE edb IS NOT NULL
    )
    GROUP BY 1
), company_units AS (
    SELECT edb,
        round_even(round(100 * coalesce(sum(saidi_value), 0), 7), 0) AS saidi_units,
        round_even(round(100 * coalesce(sum(saifi_value), 0), 7), 0) / 100 AS total_saifi,
        count(interruption_identifier) AS total_events,
        count(*) FILTER (is_unplanned) AS unplanned_events,
        round_even(sum(hundredths) / count(*), 0) / 100 AS avg_duration_minutes,
        round_even(median(hundredths), 0) / 100 AS median_duration_minutes,
        max(start_datetime) AS latest_start
    FROM outages WHERE edb IS NOT NULL GROUP BY edb
), companies AS (
    SELECT *,
        saidi_units / 100 AS total_saidi,
        round_even(1000 * unplanned_events / nullif(total_events, 0), 0) / 1000 AS unplanned_rate,
        round_even(avg(saidi_units) OVER (), 0) / 100 AS industry_avg_saidi,
        (saidi_units - round_even(avg(saidi_units) OVER (), 0)) / 100 AS saidi_vs_avg,
        rank() OVER (ORDER BY saidi_units DESC) AS saidi_rank,
        row_number() OVER (ORDER BY saidi_units DESC, edb) AS row_order
    FROM company_units
), causes AS (
    SELECT *,
        rank() OVER (PARTITION BY edb ORDER BY event_count DESC) AS cause_rank,
        (sum(event_count) OVER (PARTITION BY edb))::BIGINT AS total_unplanned,
        round_even(1000 * event_count / nullif(total_unplanned, 0), 0) / 1000 AS cause_share
    FROM (
        SELECT edb, cause_normalised,
            count(interruption_identifier) AS event_count,
            round_even(round(100 * coalesce(sum(saidi_value), 0), 7), 0) / 100 AS total_saidi,
            round_even(sum(hundredths) / count(*), 0) / 100 AS avg_duration_minutes
        FROM company_faults GROUP BY edb, cause_normalised
    )
), months AS (
    SELECT month,
        count(interruption_identifier) AS total_events,
        round_even(round(100 * coalesce(sum(saidi_value), 0), 7), 0) / 100 AS total_saidi,
        round_even(sum(hundredths) / count(*), 0) / 100 AS avg_duration_minutes,
        count(DISTINCT edb) AS companies_affected,
        count(edb) AS company_events
    FROM faults GROUP BY month
), days AS (
    SELECT edb, start_utc::DATE AS event_date, coalesce(sum(saidi_value), 0) AS saidi
    FROM faults WHERE edb IS NOT NULL GROUP BY edb, event_date
), thresholds AS (
    SELECT edb, exp(avg(ln(saidi)) + 2.5 * stddev_samp(ln(saidi))) AS threshold
    FROM days WHERE saidi > 0 GROUP BY edb HAVING count(DISTINCT saidi) > 1
), submissions AS (
    SELECT * REPLACE (CASE WHEN amount::VARCHAR NOT LIKE '%nan' THEN amount END AS amount) FROM disclosures
), figures AS (
    SELECT edb, disc_yr, feeder_id, lower(measure_name) AS measure, amount
    FROM submissions
    WHERE edb IS NOT NULL AND disc_yr IS NOT NULL AND feeder_id IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY edb, disc_yr, feeder_id, measure ORDER BY submitted_at DESC NULLS LAST, amount DESC
    ) = 1
), loads AS (
    SELECT * REPLACE (
        CASE WHEN saidi_value::VARCHAR NOT LIKE '%nan' THEN saidi_value END AS saidi_value,
        CASE WHEN saifi_value::VARCHAR NOT LIKE '%nan' THEN saifi_value END AS saifi_value
    )
    FROM interruption_loads
), calendar AS (
    SELECT *, row_number() OVER (ORDER BY snapshot_date) AS snapshot_no
    FROM (
        SELECT make_timestamp(epoch_us(ingested_at))::DATE AS snapshot_date, max(ingested_at) AS ingested_at
        FROM loads GROUP BY 1
    )
), snapshots AS (
    SELECT * FROM loads JOIN calendar USING (ingested_at)
), snapshot_outages AS (
    -- 300,000 microseconds are half a hundredth of a minute, which still rounds to zero.
    SELECT DISTINCT * FROM snapshots WHERE epoch_us(end_datetime) - epoch_us(start_datetime) > 300000
)
