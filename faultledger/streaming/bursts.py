"""Detect storm-like bursts: sliding windows of a few hours in which several feeders of one subnetwork fail.

An exact distinct count in Spark's state store would hold all of a subnetwork's feeders in a single value.
Instead, each micro-batch appends its counts per feeder and hour to a table and recomputes the affected windows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultledger.functions.measures import total
from faultledger.functions.periods import HOUR, to_micros, time_bucket
from faultledger.operators.cleaning import faults, filter_valid_outages
from faultledger.session import partitions_for
from faultledger.sources.lake import Lake
from faultledger.sources.versioned import VersionedTable
from faultledger.streaming.arrivals import deduplicate_stream
from faultledger.streaming.sinks import start_merge_stream, merge_once

SUBNETWORK_KEY = ["edb", "subnetwork"]


def bursts_table(lake: Lake) -> VersionedTable:
    """Return the bursts table, with one row per subnetwork and period that has a burst."""
    return lake.maintained("fault_bursts", *SUBNETWORK_KEY, "period_start")


def follow_bursts(
    lake: Lake,
    arrivals: DataFrame,
    hours: int = 3,
    min_feeders: int = 2,
    every: str | None = None,
    deduplicate: bool = True,
) -> StreamingQuery:
    """Start the stream that updates ``bursts_table``. Periods last ``hours`` and start on every UTC hour."""
    table = bursts_table(lake)
    hourly_table = VersionedTable(lake.spark, f"{table.path}/feeder_hours")

    def recompute_bursts(new_faults: DataFrame, batch_id: int) -> DataFrame:
        merge_once(hourly_table, new_faults, batch_id, _aggregate_feeder_hours)
        return _aggregate_affected_periods(hourly_table.read(), batch_id, hours).filter(
            F.col("feeders") >= min_feeders
        )

    faults_df = faults(filter_valid_outages(arrivals), *SUBNETWORK_KEY)
    columns = [*SUBNETWORK_KEY, "feeder_id", "start_datetime", "customers_interrupted"]
    return start_merge_stream(
        table,
        deduplicate_stream(faults_df, *columns, deduplicate=deduplicate),
        every,
        recompute_bursts,
    )


def _aggregate_feeder_hours(new_faults: DataFrame, batch_id: int) -> DataFrame:
    return (
        new_faults.groupBy(
            *SUBNETWORK_KEY,
            "feeder_id",
            time_bucket("start_datetime", HOUR).alias("hour"),
        )
        .agg(
            F.count("*").alias("faults"),
            total("customers_interrupted").alias("customers_interrupted"),
        )
        .withColumn("batch", F.lit(batch_id))
    )


def _aggregate_affected_periods(
    counts_df: DataFrame, batch_id: int, hours: int
) -> DataFrame:
    """Return totals across all batches so far for the periods in which the given batch has a fault."""
    hour = F.col("hour")
    batch = F.col("batch")
    max_offset = hours - 1
    affected_df = counts_df.filter(batch == batch_id)
    if batch_id > 0:
        affected_df = affected_df.unionByName(
            _filter_nearby_counts(
                affected_df, counts_df.filter(batch < batch_id), max_offset
            )
        )
    num_partitions = partitions_for(counts_df.sparkSession, affected_df.count() * hours)
    return (
        _aggregate_subnetwork_hours(affected_df, hours, num_partitions)
        # A subnetwork now has at most a few rows per hour. Co-locating them avoids a shuffle after the explode.
        .repartition(num_partitions, *SUBNETWORK_KEY)
        .withColumn("period", F.explode(F.sequence(hour - max_offset, hour)))
        .groupBy(
            *SUBNETWORK_KEY,
            F.timestamp_micros(F.col("period") * to_micros(HOUR)).alias("period_start"),
        )
        .agg(
            total(
                F.when(hour - F.col("period") < F.col("gap"), F.col("feeders"))
            ).alias("feeders"),
            F.sum("faults").alias("faults"),
            F.sum("customers_interrupted").alias("customers_interrupted"),
            F.max(batch).alias("batch"),
        )
        .filter(batch == batch_id)
        .drop("batch")
    )


def _aggregate_subnetwork_hours(
    counts_df: DataFrame, hours: int, num_partitions: int
) -> DataFrame:
    """Aggregate by subnetwork, hour and ``gap``: the hours since the feeder's previous row, capped at ``hours``.

    A row is its feeder's first occurrence in exactly those periods that start less than ``gap`` hours before it.
    This reduces a period's distinct feeder count to a sum, so no task has to hold the set of feeders.
    """
    hour = F.col("hour")
    previous_hour = F.lag(hour).over(
        Window.partitionBy(*SUBNETWORK_KEY, "feeder_id").orderBy(hour)
    )
    return (
        # A feeder has at most one row per hour and batch.
        counts_df.repartition(num_partitions, *SUBNETWORK_KEY, "feeder_id")
        .withColumn("gap", F.least(hour - previous_hour, F.lit(hours)))
        .groupBy(*SUBNETWORK_KEY, hour, "gap")
        .agg(
            F.count("feeder_id").alias("feeders"),
            F.sum("faults").alias("faults"),
            F.sum("customers_interrupted").alias("customers_interrupted"),
            F.max("batch").alias("batch"),
        )
    )


def _filter_nearby_counts(
    new_df: DataFrame, history_df: DataFrame, max_offset: int
) -> DataFrame:
    """Return the ``history_df`` rows within ``max_offset`` hours of a ``new_df`` row in the same subnetwork."""
    hour = F.col("hour")
    keys_df = (
        new_df.select(*SUBNETWORK_KEY, hour)
        .distinct()
        .withColumn("hour", F.explode(F.sequence(hour - max_offset, hour + max_offset)))
    )
    # Collect the hour bounds as literals so that predicate pushdown can skip the rest of the history.
    min_hour, max_hour = new_df.agg(
        F.min(hour) - max_offset, F.max(hour) + max_offset
    ).first()
    return history_df.filter(hour.between(min_hour, max_hour)).join(
        keys_df, [*SUBNETWORK_KEY, "hour"], "left_semi"
    )
