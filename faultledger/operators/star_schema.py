"""Build a star schema for BI tools: an outage fact table with company, cause and feeder dimensions.

The feeder dimension is SCD Type 2: each disclosure submission creates a new version, and an outage references the
version in effect at its start time. Surrogate keys are hashes of the natural keys, so they are stable across runs.
An unknown company or feeder gets a regular dimension row.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultledger.operators.cleaning import known
from faultledger.operators.disclosures import FEEDER_FILING_KEY
from faultledger.operators.skew import find_hot_key_hashes
from faultledger.operators.timelines import (
    Timeline,
    apply_over_timelines,
    preceding_max,
)
from faultledger.sources.schemas import FEEDER_KEY, TIME_COLUMNS
from faultledger.sources.scratch import materialise

FACT_TABLE = "outages"
DIMENSION_KEYS = {
    "companies": "company_key",
    "causes": "cause_key",
    "feeders": "feeder_key",
}
FEEDER_MEASURES = ("customers", "line_km", "asset_age_years")
FACT_COLUMNS = (
    "interruption_identifier",
    *TIME_COLUMNS,
    "duration_minutes",
    "is_unplanned",
    "saidi_value",
    "saifi_value",
    "customers_interrupted",
)

_END_OF_TIME = 2**63 - 1


def build_star_schema(
    outages: DataFrame, disclosures: DataFrame
) -> dict[str, DataFrame]:
    """Build the fact table and three dimensions from categorised outages, keyed by table name.

    For each measure, a feeder version takes the value submitted so far with the latest disclosure year, breaking
    ties by latest submission, then largest amount. ``valid_from`` is null in a feeder's first version, and
    ``valid_to`` (exclusive) is null in its last.
    """
    event_time = F.col("at")
    is_outage = F.col("is_outage")
    facts = outages.select(
        *FEEDER_KEY, "cause_normalised", *FACT_COLUMNS, F.lit(True).alias("is_outage")
    )
    facts = facts.withColumn("at", F.unix_micros("start_datetime")).drop(
        "start_datetime"
    )
    events = _get_feeder_submissions(disclosures).unionByName(
        facts, allowMissingColumns=True
    )
    events = materialise(events.withColumn("feeder", _surrogate_key(*FEEDER_KEY)))
    feeders, causes = _collect_feeders_and_causes(events)
    hot_feeder_hashes = find_hot_key_hashes(feeders, ["feeder"], counted="events")
    surrogate_keys = {
        "company_key": _surrogate_key("edb"),
        "cause_key": _surrogate_key("cause_normalised"),
        "feeder_key": _surrogate_key(*FEEDER_KEY, "since"),
    }

    def add_as_of_version(df: DataFrame, timeline: Timeline) -> DataFrame:
        latest_measures = {
            f"known_{name}": preceding_max(F.col(name)) for name in FEEDER_MEASURES
        }
        return timeline.with_earlier(
            df, since=preceding_max(F.when(~is_outage, event_time)), **latest_measures
        )

    def add_version_and_keys(df: DataFrame) -> DataFrame:
        return apply_over_timelines(
            df, ["feeder"], ["at", "is_outage"], add_as_of_version, hot_feeder_hashes
        ).withColumns(surrogate_keys)

    keyed_facts = (
        add_version_and_keys(events)
        .filter(is_outage)
        .withColumn("start_datetime", F.timestamp_micros(event_time))
    )
    return {
        FACT_TABLE: keyed_facts.select(*surrogate_keys, *FACT_COLUMNS),
        "companies": feeders.select(
            surrogate_keys["company_key"].alias("company_key"), "edb"
        ).distinct(),
        "causes": causes.select(
            surrogate_keys["cause_key"].alias("cause_key"), "cause_normalised"
        ),
        "feeders": add_version_and_keys(
            _get_version_boundaries(events, feeders)
        ).select(
            "feeder_key",
            *FEEDER_KEY,
            F.timestamp_micros("since").alias("valid_from"),
            F.timestamp_micros(F.when(event_time < _END_OF_TIME, event_time)).alias(
                "valid_to"
            ),
            *(F.col(f"known_{name}.amount").alias(name) for name in FEEDER_MEASURES),
        ),
    }


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each foreign ``key`` that matches zero or multiple rows in its ``dimension``, in a single scan."""
    fact_keys = tables[FACT_TABLE].select(
        *(F.col(key).alias(name) for name, key in DIMENSION_KEYS.items())
    )
    fact_keys = fact_keys.unpivot(
        [], list(DIMENSION_KEYS), "dimension", "key"
    ).withColumn("rows", F.lit(0))
    dimension_keys = (
        tables[name].select(F.lit(name), key, F.lit(1))
        for name, key in DIMENSION_KEYS.items()
    )
    all_keys = reduce(DataFrame.union, dimension_keys, fact_keys)
    match_counts = all_keys.groupBy("dimension", "key").agg(
        (F.min("rows") == 0).alias("is_used"), F.sum("rows").alias("rows")
    )
    return match_counts.filter(F.col("is_used") & (F.col("rows") != 1)).drop("is_used")


def denormalise(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact table to its three dimensions."""
    joined_df = tables[FACT_TABLE].join(tables["feeders"].drop("edb"), "feeder_key")
    return joined_df.join(tables["companies"], "company_key").join(
        tables["causes"], "cause_key"
    )


def _get_feeder_submissions(disclosures: DataFrame) -> DataFrame:
    """Return one row per feeder and submission time (``at``), with the submitted measures."""
    measure = F.lower("measure_name")
    valid_df = known(disclosures, *FEEDER_FILING_KEY, "amount", "submitted_at").filter(
        measure.isin(*FEEDER_MEASURES)
    )
    versioned_amount = F.struct("disc_yr", "submitted_at", "amount")
    submissions = valid_df.groupBy(
        *FEEDER_KEY, F.unix_micros("submitted_at").alias("at")
    ).agg(
        *(
            F.max(F.when(measure == name, versioned_amount)).alias(name)
            for name in FEEDER_MEASURES
        )
    )
    return submissions.withColumn("is_outage", F.lit(False))


def _collect_feeders_and_causes(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct feeders with their ``events`` counts, and the distinct outage causes, in a single scan."""
    cause_columns = ("is_outage", "cause_normalised")
    grouped = events.groupingSets(
        [FEEDER_KEY, cause_columns], *FEEDER_KEY, *cause_columns
    )
    counts = materialise(
        grouped.agg(
            F.count("*").alias("events"), (F.grouping("edb") == 0).alias("is_feeder")
        )
    )
    feeders = counts.filter("is_feeder").select(
        _surrogate_key(*FEEDER_KEY).alias("feeder"), *FEEDER_KEY, "events"
    )
    return feeders, counts.filter("is_outage").select("cause_normalised")


def _get_version_boundaries(events: DataFrame, feeders: DataFrame) -> DataFrame:
    """Return each feeder's submissions, plus a sentinel row at ``_END_OF_TIME`` for its current version."""
    # Outages and submissions are stored in separate files, so predicate pushdown skips the outage data.
    submissions = events.filter(~F.col("is_outage"))
    sentinel_rows = feeders.drop("events").withColumns(
        {"at": F.lit(_END_OF_TIME), "is_outage": F.lit(False)}
    )
    return submissions.unionByName(sentinel_rows, allowMissingColumns=True)


def _surrogate_key(*columns: str) -> Column:
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))
