"""Sessionise each feeder's faults into episodes, in which each fault starts soon after the previous one.

Spark's session windows emit a session only once the watermark closes it, but a late record may bridge two
episodes at any time. Instead, each micro-batch merges its faults with the neighbouring stored episodes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultledger.functions.measures import total
from faultledger.functions.periods import to_micros, time_bucket
from faultledger.operators.cleaning import faults, filter_valid_outages
from faultledger.sources.lake import Lake
from faultledger.sources.schemas import FEEDER_KEY
from faultledger.sources.tables import Table
from faultledger.sources.versioned import DELETED_COLUMN, VersionedTable
from faultledger.streaming.arrivals import deduplicate_stream
from faultledger.streaming.sinks import start_merge_stream


def episodes_table(lake: Lake) -> VersionedTable:
    """Return the episodes table, with one row per episode, including single-fault episodes."""
    return lake.maintained("feeder_episodes", *FEEDER_KEY, "first_start")


def follow_episodes(
    lake: Lake,
    arrivals: DataFrame,
    max_gap: timedelta = timedelta(hours=6),
    every: str | None = None,
    deduplicate: bool = True,
) -> StreamingQuery:
    """Start the stream that updates ``episodes_table``. A gap longer than ``max_gap`` starts a new episode."""
    table = episodes_table(lake)
    staging_table = Table(lake.spark, f"{table.path}/latest_batch")

    def compute_episode_changes(new_faults: DataFrame, _batch_id: int) -> DataFrame:
        partial_df = _build_partial_episodes(new_faults, max_gap)
        if not table.exists():
            return _merge_episodes(partial_df, partial_df.limit(0), max_gap)
        # Materialise the partial episodes: they are read twice, and a stateful micro-batch must run only once.
        staging_table.write(partial_df)
        partial_df = staging_table.read()
        return _merge_episodes(
            partial_df, _read_nearby_episodes(table, partial_df, max_gap), max_gap
        )

    columns = [*FEEDER_KEY, "start_datetime", "saidi_value"]
    faults_df = deduplicate_stream(
        faults(filter_valid_outages(arrivals), *FEEDER_KEY),
        *columns,
        deduplicate=deduplicate,
    )
    return start_merge_stream(table, faults_df, every, compute_episode_changes)


def _build_partial_episodes(new_faults: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate faults into time buckets of ``max_gap``. Faults in one bucket always share an episode.

    This limits each feeder to a few rows per day, regardless of its fault count.
    """
    return (
        new_faults.groupBy(
            *FEEDER_KEY, time_bucket("start_datetime", max_gap).alias("slot")
        )
        .agg(
            F.min("start_datetime").alias("first_start"),
            F.max("start_datetime").alias("last_start"),
            F.count("*").alias("faults"),
            total("saidi_value").alias("total_saidi"),
        )
        .drop("slot")
    )


def _read_nearby_episodes(
    table: VersionedTable, partial_df: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Read the stored episodes within ``max_gap`` of the time range of their feeder's new faults.

    The episode for a given key only ever grows, so it is safe to filter versions before merging them.
    """
    first_start = F.unix_micros("first_start")
    last_start = F.unix_micros("last_start")
    lower_bound = F.min(first_start) - to_micros(max_gap)
    upper_bound = F.max(last_start) + to_micros(max_gap)
    bounds_df = partial_df.groupBy(*FEEDER_KEY).agg(
        lower_bound.alias("since"), upper_bound.alias("until")
    )
    # Collect the batch's lower bound as a literal so that predicate pushdown can skip older row groups.
    is_recent = F.col("last_start") >= F.timestamp_micros(
        F.lit(partial_df.agg(lower_bound).first()[0])
    )

    def filter_overlapping(stored_df: DataFrame) -> DataFrame:
        overlaps = (last_start >= F.col("since")) & (first_start <= F.col("until"))
        return (
            stored_df.filter(is_recent)
            .join(bounds_df, list(FEEDER_KEY))
            .filter(overlaps)
            .drop("since", "until")
        )

    return table.read(filter_overlapping)


def _merge_episodes(
    partial_df: DataFrame, stored_df: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return new and updated episodes, plus a tombstone for each stored episode merged into an earlier one."""
    first_start = F.col("first_start")
    episode_start = F.col("opened")
    is_new = F.col("is_new")
    feeder_window = Window.partitionBy(*FEEDER_KEY).orderBy(first_start)
    previous_end = F.max("last_start").over(
        feeder_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.coalesce(
        F.unix_micros(first_start) - F.unix_micros(previous_end) <= to_micros(max_gap),
        F.lit(False),
    )
    # Emit a superseded episode twice: once to count towards the merged episode, once as a tombstone for its old key.
    deleted_flags = F.when(
        ~is_new & (first_start > episode_start), F.lit([False, True])
    ).otherwise(F.lit([False]))
    return (
        partial_df.withColumn("is_new", F.lit(True))
        .unionByName(stored_df.withColumn("is_new", F.lit(False)))
        .withColumn("opens", ~within_gap)
        .withColumn(
            "opened", F.max(F.when(F.col("opens"), first_start)).over(feeder_window)
        )
        .withColumn(DELETED_COLUMN, F.explode(deleted_flags))
        .groupBy(
            *FEEDER_KEY,
            F.when(F.col(DELETED_COLUMN), first_start)
            .otherwise(episode_start)
            .alias("first_start"),
            DELETED_COLUMN,
        )
        .agg(
            F.max("last_start").alias("last_start"),
            F.sum("faults").alias("faults"),
            F.sum("total_saidi").alias("total_saidi"),
            F.bool_or(is_new).alias("is_new"),
        )
        .filter(is_new | F.col(DELETED_COLUMN))
        .drop("is_new")
    )
