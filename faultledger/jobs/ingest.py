"""Ingest source datasets into bronze, keeping every row and column unchanged and adding lineage columns."""

import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime, timedelta
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultledger.functions.measures import total
from faultledger.functions.periods import utc_midnight, run_timestamp, utc_today
from faultledger.session import run_concurrently
from faultledger.sources.datasets import (
    dataset_fingerprint,
    read_dataset,
    create_small_dataframe,
)
from faultledger.sources.lake import INTERRUPTIONS, Lake
from faultledger.sources.releases import read_releases
from faultledger.sources.tables import MissingTableError, Snapshot

log = logging.getLogger(__name__)

# The regulator that publishes the datasets.
SOURCE = "COMCOM"

# Allows over ten years of hourly loads. A table with more was timestamped per row instead of per load, and is rejected.
MAX_LOADS = 100_000

OUTCOME_SCHEMA = "dataset string, status string, row_count bigint, companies bigint, column_count int, error string"


class IngestError(RuntimeError):
    """Raised when one or more datasets cannot be ingested."""


@dataclass(frozen=True)
class Outcome:
    """The result of ingesting one dataset: its counts if the status is ``ok``, or the error if it is ``failed``."""

    dataset: str
    status: str
    row_count: int | None = None
    companies: int | None = None
    column_count: int | None = None
    error: str | None = None


def add_lineage_columns(
    df: DataFrame, ingested_at: datetime | None = None, source: str = SOURCE
) -> DataFrame:
    """Add the ``ingested_at`` (default: now) and ``source`` columns."""
    return df.withColumns(
        {"ingested_at": run_timestamp(ingested_at), "source": F.lit(source)}
    )


def write_bronze_snapshot(
    snapshot: Snapshot,
    df: DataFrame,
    ingested_at: datetime | None = None,
    **metadata: str,
) -> None:
    """Write one load as a bronze snapshot, recording ``ingested_at`` (default: now) and ``metadata`` in the commit."""
    ingested_at = ingested_at or datetime.now(UTC)
    snapshot.write(
        add_lineage_columns(df, ingested_at),
        ingested_at=ingested_at.astimezone(UTC).isoformat(),
        **metadata,
    )


def get_ingested_at(snapshot: Snapshot) -> datetime:
    """Return the ingestion timestamp of a committed bronze snapshot."""
    return datetime.fromisoformat(snapshot.receipt()["ingested_at"])


def is_ingested(snapshot: Snapshot, uri: str) -> bool:
    """Return whether the snapshot was ingested from ``uri`` and the source is unchanged or has since been removed."""
    if (
        not snapshot.is_finished()
        or (metadata := snapshot.receipt()).get("landed_from") != uri
    ):
        return False
    try:
        return metadata["identity"] == dataset_fingerprint(snapshot.spark, uri)
    except AnalysisException as error:
        return error.getCondition() == "PATH_NOT_FOUND"


def ingest(
    lake: Lake,
    registry: Mapping[str, str],
    day: date | None = None,
    ingested_at: datetime | None = None,
) -> list[Outcome]:
    """Ingest every dataset in ``registry``, a mapping of name to URI, as the snapshot for ``day`` (default: today).

    A dataset that is unreadable or has no ``edb`` column fails without affecting the others, and its existing
    snapshots are unchanged. Re-ingesting a day overwrites only that day.
    """
    day = day or utc_today()

    def ingest_dataset(dataset: str) -> Outcome:
        try:
            fingerprint = dataset_fingerprint(lake.spark, registry[dataset])
            raw_df = read_dataset(lake.spark, registry[dataset], required=["edb"])
            snapshot = lake.bronze(dataset).snapshot(day)
            write_bronze_snapshot(
                snapshot,
                raw_df,
                ingested_at,
                landed_from=registry[dataset],
                identity=fingerprint,
            )
            row_count, company_count = (
                snapshot.read().agg(F.count("*"), F.count_distinct("edb")).first()
            )
        except Exception as error:
            log.warning("could not land %s: %s", dataset, error)
            return Outcome(dataset, "failed", error=f"{type(error).__name__}: {error}")
        log.info(
            "landed %s for %s: %d rows from %d companies",
            dataset,
            day,
            row_count,
            company_count,
        )
        return Outcome(dataset, "ok", row_count, company_count, len(raw_df.columns))

    return run_concurrently(lake.spark, ingest_dataset, registry)


def ingest_releases(
    lake: Lake, paths: Mapping[str, str], day: date | None = None
) -> Snapshot:
    """Ingest the releases accepted by ``read_releases`` as one outage snapshot for ``day`` (default: today).

    The release name is dropped, so cleaning treats a record that appears in two releases as a duplicate.
    """
    releases_df, rejected = read_releases(lake.spark, paths)
    if len(rejected) == len(paths):
        raise IngestError("every release was refused")
    snapshot = lake.bronze().snapshot(day or utc_today())
    write_bronze_snapshot(snapshot, releases_df.drop("release_name"))
    return snapshot


def raise_on_failure(outcomes: list[Outcome]) -> None:
    """Raise ``IngestError`` if any dataset failed."""
    failures = [
        f"{outcome.dataset}: {outcome.error}" for outcome in outcomes if outcome.error
    ]
    if failures:
        raise IngestError(f"could not land {'; '.join(failures)}")


def outcomes_to_dataframe(lake: Lake, outcomes: list[Outcome]) -> DataFrame:
    """Convert the outcomes of ``ingest`` to a DataFrame with one row per dataset."""
    return create_small_dataframe(
        lake.spark, [asdict(outcome) for outcome in outcomes], OUTCOME_SCHEMA
    )


def get_load_times(loads_df: DataFrame) -> dict[date, list[datetime]]:
    """Return the distinct load timestamps, grouped by UTC day and sorted oldest first."""
    timestamp_rows = (
        loads_df.select(F.unix_micros("ingested_at")).distinct().take(MAX_LOADS + 1)
    )
    if len(timestamp_rows) > MAX_LOADS:
        raise IngestError(
            f"over {MAX_LOADS} values of ingested_at; it should be the same on all rows of a download"
        )
    times_by_day = defaultdict(list)
    for (epoch_micros,) in sorted(timestamp_rows):
        load_time = datetime.fromtimestamp(0, UTC) + timedelta(
            microseconds=epoch_micros
        )
        times_by_day[load_time.date()].append(load_time)
    return dict(times_by_day)


def select_load(loads_df: DataFrame, load_time: datetime) -> DataFrame:
    """Return the rows of one load. Predicate pushdown lets the scan skip the files of other loads."""
    return loads_df.filter(F.col("ingested_at") == F.lit(load_time))


def get_daily_snapshots(loads_df: DataFrame) -> dict[date, DataFrame]:
    """Return the last load of each UTC day, oldest day first."""
    return {
        day: select_load(loads_df, load_times[-1])
        for day, load_times in get_load_times(loads_df).items()
    }


def ingest_loads(
    lake: Lake,
    loads_df: DataFrame,
    dataset: str = INTERRUPTIONS,
    one_by_one: bool = False,
) -> None:
    """Ingest each UTC day's last load as that day's snapshot. With ``one_by_one``, ingest its earlier loads first.

    A day that already holds the same load or a later one is skipped, so its downstream tables stay valid.
    Expired days are not restored.
    """
    times_by_day = get_load_times(loads_df)

    def ingest_day(day: date) -> None:
        snapshot = lake.bronze(dataset).snapshot(day)
        for load_time in times_by_day[day] if one_by_one else times_by_day[day][-1:]:
            if not snapshot.is_expired() and (
                not snapshot.is_finished() or get_ingested_at(snapshot) < load_time
            ):
                write_bronze_snapshot(
                    snapshot, select_load(loads_df, load_time), load_time
                )

    run_concurrently(lake.spark, ingest_day, times_by_day)


def read_stored_loads(lake: Lake, until: date = date.max) -> DataFrame:
    """Union the lake's outage snapshots up to and including ``until`` into one DataFrame of loads.

    Each ``ingested_at`` is a literal, so filtering to one load prunes the scans of all other days. A load whose
    timestamp falls outside its snapshot day is assigned the start of the snapshot day.
    """

    def read_load(day: date) -> DataFrame:
        snapshot = lake.bronze().snapshot(day)
        ingested_at = get_ingested_at(snapshot)
        load_time = ingested_at if ingested_at.date() == day else utc_midnight(day)
        return (
            snapshot.read()
            .drop("source")
            .withColumn("ingested_at", run_timestamp(load_time))
        )

    if not (days := [day for day in lake.bronze().days() if day <= until]):
        raise MissingTableError(f"no finished snapshot under {lake.root} by {until}")
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), map(read_load, days)
    )


def bronze_inventory(lake: Lake) -> DataFrame:
    """Summarise each bronze outage snapshot: ingestion time, row and company counts, and raw SAIDI."""
    return (
        lake.bronze()
        .read_all("ingested_at timestamp, edb string, saidi_value double")
        .groupBy("snapshot_date")
        .agg(
            F.max("ingested_at").alias("ingested_at"),
            F.count("*").alias("row_count"),
            F.count_distinct("edb").alias("companies"),
            total("saidi_value").alias("total_saidi"),
        )
    )
