"""Schemas of the published datasets, and the columns added in the lake."""

INTERRUPTIONS_SCHEMA = (
    "edb string, disc_yr int, interruption_identifier string, start_datetime timestamp, "
    "end_datetime timestamp, planned_or_unplanned string, cause string, saidi_value double, "
    "saifi_value double, subnetwork string, explanation string, feeder_id bigint, customers_interrupted int"
)
LOADS_SCHEMA = f"{INTERRUPTIONS_SCHEMA}, ingested_at timestamp"
DISCLOSURES_SCHEMA = (
    "edb string, disc_yr int, feeder_id bigint, measure_name string, amount double, unit string, "
    "submitted_at timestamp, remark string"
)
VOCABULARY_SCHEMA = "alias string, category string"
EDITS_SCHEMA = f"{VOCABULARY_SCHEMA}, edited_at timestamp"
FILINGS_SCHEMA = "edb string, interruption_identifier string, feeder_id bigint, start_datetime timestamp, filed_at timestamp"
LIMITS_SCHEMA = "edb string, reporting_year int, saidi_limit double, saifi_limit double"

TIME_COLUMNS = ("start_datetime", "end_datetime")
FEEDER_KEY = ("edb", "feeder_id")
OUTAGE_KEY = ("edb", "interruption_identifier")

# Columns required by cleaning and the gold tables. Other columns pass through and are included in deduplication.
CORE_COLUMNS = (
    *OUTAGE_KEY,
    *TIME_COLUMNS,
    "planned_or_unplanned",
    "cause",
    "saidi_value",
    "saifi_value",
)

# Lineage metadata columns, which carry no business data.
LINEAGE_COLUMNS = ("ingested_at", "source", "silver_processed_at", "snapshot_date")

# Columns derived from the source columns during cleaning.
DERIVED_COLUMNS = ("duration_minutes", "cause_normalised", "is_unplanned")
