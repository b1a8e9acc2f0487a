"""End-to-end lake jobs that run on a directory of published tables and report on the data they wrote."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultledger.functions.periods import utc_midnight
from faultledger.jobs import gold, ingest, mart, refresh, reports, silver
from faultledger.operators.star_schema import FEEDER_MEASURES, denormalise
from faultledger.plans.inputs import PUBLICATION_DAY, Inputs, get_output_lake
from faultledger.sources.lake import DISCLOSURES, INTERRUPTIONS, Lake


def bronze_ingest_job(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    day: date = PUBLICATION_DAY,
    datasets: Sequence[str] = (INTERRUPTIONS, DISCLOSURES),
) -> DataFrame:
    """Ingest each dataset as a bronze snapshot and return its status. One failure does not stop the others."""
    inputs = Inputs(spark, data_dir)
    lake = get_output_lake(spark, lake_root)
    outcomes = ingest.ingest(lake, {name: inputs.path(name) for name in datasets}, day)
    return ingest.outcomes_to_dataframe(lake, outcomes)


def bronze_daily_snapshots(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest a series of loads as one snapshot per UTC day, and list the retained snapshots."""
    lake = get_output_lake(spark, lake_root)
    ingest.ingest_loads(lake, Inputs(spark, data_dir).loads(), one_by_one=True)
    return ingest.bronze_inventory(lake)


def snapshot_read(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    day: date = PUBLICATION_DAY,
) -> DataFrame:
    """Ingest a series of loads and read the snapshot for ``day``. The result is empty if there is none."""
    loads = Inputs(spark, data_dir).loads()
    lake = get_output_lake(spark, lake_root)
    ingest.ingest_loads(lake, loads)
    snapshot = lake.bronze().snapshot(day)
    snapshot_df = (
        snapshot.read()
        if snapshot.is_finished()
        else ingest.add_lineage_columns(loads.limit(0))
    )
    return snapshot_df.withColumn("snapshot_date", F.lit(day))


def silver_job(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    day: date = PUBLICATION_DAY,
) -> DataFrame:
    """Ingest the outage dataset, clean it into silver, write the cleaning reports and return the silver rows."""
    inputs = Inputs(spark, data_dir)
    lake = get_output_lake(spark, lake_root)
    ingest.write_bronze_snapshot(
        lake.bronze().snapshot(day), inputs.records(), utc_midnight(day)
    )
    snapshot = silver.build_silver(lake, day, inputs.vocabulary())
    reports.write_reports(lake, silver.build_cleaning_reports(snapshot))
    return snapshot.read()


def silver_quarantine(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    day: date = PUBLICATION_DAY,
) -> DataFrame:
    """Write valid records to silver, and quarantine the rejected records with their rejection reasons."""
    inputs = Inputs(spark, data_dir)
    lake = _ensure_silver_snapshot(inputs, lake_root, day)
    return silver.write_quarantine(lake, day, inputs.records()).read()


def silver_backfill(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Backfill silver for every day in a series of loads, and return the daily audit.

    The oldest day runs on its own first, so the job fails fast before processing the full history.
    """
    inputs = Inputs(spark, data_dir)
    lake = get_output_lake(spark, lake_root)
    ingest.ingest_loads(lake, inputs.loads())
    silver.backfill(lake, inputs.vocabulary(), max_days=1)
    silver.backfill(lake, inputs.vocabulary())
    return silver.daily_audit(lake)


def disclosure_figures(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    day: date = PUBLICATION_DAY,
) -> DataFrame:
    """Clean the disclosures into a silver table with one row per feeder and year."""
    disclosures = Inputs(spark, data_dir).disclosures()
    return silver.write_feeder_metrics(
        get_output_lake(spark, lake_root), day, disclosures
    ).read()


def gold_job(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    day: date = PUBLICATION_DAY,
) -> DataFrame:
    """Publish the three gold tables from a stored silver snapshot, and list their rows."""
    lake = _ensure_silver_snapshot(Inputs(spark, data_dir), lake_root, day)
    gold.build_gold(lake, day)
    return gold.list_gold_rows(lake)


def outage_mart_job(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the star schema, and return each outage with its company, cause and point-in-time feeder measures."""
    inputs = Inputs(spark, data_dir)
    lake = get_output_lake(spark, lake_root)
    mart.build_mart(lake, inputs.outages(categorised=True), inputs.disclosures())
    outage_columns = (
        "edb",
        "interruption_identifier",
        "feeder_id",
        "start_datetime",
        "saidi_value",
        "cause_normalised",
    )
    return denormalise(mart.outage_mart_tables(lake).read()).select(
        *outage_columns, *FEEDER_MEASURES
    )


def lake_refresh_job(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    day: date = PUBLICATION_DAY,
) -> DataFrame:
    """Refresh the lake in two runs, the second resuming after silver, and return each table's row count."""
    inputs = Inputs(spark, data_dir)
    lake = get_output_lake(spark, lake_root)
    source_paths = {name: inputs.path(name) for name in (INTERRUPTIONS, DISCLOSURES)}
    for target_layer in ("silver", "gold"):
        refresh.refresh_lake(
            lake, source_paths, day, inputs.vocabulary(), through=target_layer
        )
    return refresh.count_stored_rows(lake, source_paths, day)


def raw_exploration_job(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the exploration reports for the raw datasets, and return the dataset overview."""
    inputs = Inputs(spark, data_dir)
    raw_reports = reports.build_raw_reports(inputs.records(), inputs.disclosures())
    return reports.write_reports(get_output_lake(spark, lake_root), raw_reports)[
        "dataset_overview"
    ]


def silver_exploration_job(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    day: date = PUBLICATION_DAY,
) -> DataFrame:
    """Write the exploration reports for a stored silver snapshot, and return SAIDI per company."""
    lake = _ensure_silver_snapshot(Inputs(spark, data_dir), lake_root, day)
    return reports.write_reports(lake, reports.build_silver_reports(lake, day))[
        "saidi_by_company"
    ].orderBy("row_order")


def dashboard_job(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    day: date = PUBLICATION_DAY,
) -> DataFrame:
    """Write the dashboard reports from the gold tables, and return the headline metrics."""
    lake = _ensure_silver_snapshot(Inputs(spark, data_dir), lake_root, day)
    if not gold.is_gold_current(lake, day):
        gold.build_gold(lake, day)
    return reports.write_reports(lake, reports.build_dashboard_reports(lake))[
        "headline"
    ]


def _ensure_silver_snapshot(inputs: Inputs, lake_root: str | None, day: date) -> Lake:
    """Clean the raw outages directly into the silver snapshot for ``day``, and return the output lake.

    An existing snapshot is reused if its input fingerprint matches.
    """
    lake = get_output_lake(inputs.spark, lake_root)
    snapshot = lake.silver().snapshot(day)
    fingerprint = inputs.identity() if lake_root else None
    if not (
        snapshot.is_finished() and snapshot.receipt().get("identity") == fingerprint
    ):
        silver.write_silver(
            lake,
            day,
            ingest.add_lineage_columns(inputs.records()),
            inputs.vocabulary(),
            identity=fingerprint,
        )
    return lake
