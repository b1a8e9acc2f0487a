"""Helpers for starting streaming queries and merging their micro-batches into a table exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faultledger.sources.versioned import VersionedTable

BatchChangesFn = Callable[[DataFrame, int], DataFrame]

# State grows with the number of distinct records, so keep it on disk and use changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # All state stores on an executor share one memory budget, regardless of its partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

_stream_start_lock = Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, table_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval. Without one, process the available data and stop."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _stream_start_lock, _apply_state_store_defaults(spark):
        return writer.option("checkpointLocation", f"{table_path}/_checkpoint").start()


def start_merge_stream(
    table: VersionedTable,
    updates_df: DataFrame,
    every: str | None = None,
    changes_from: BatchChangesFn | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch of ``updates_df`` into ``table`` using ``merge_once``."""
    sink = partial(merge_once, table, changes_from=changes_from)
    return start(
        table.spark,
        updates_df.writeStream.outputMode("update").foreachBatch(sink),
        table.path,
        every,
    )


def merge_once(
    table: VersionedTable,
    batch: DataFrame,
    batch_id: int,
    changes_from: BatchChangesFn | None = None,
) -> None:
    """Idempotently merge a micro-batch into the table, transforming it with ``changes_from`` if given.

    The manifest records the last committed batch id, so a batch that Spark replays after a restart is skipped.
    """
    if table.receipt().get("batch_id", -1) < batch_id:
        table.merge(
            changes_from(batch, batch_id) if changes_from else batch, batch_id=batch_id
        )
    else:
        # Spark must still execute the batch to bring the state store up to date.
        batch.write.format("noop").mode("append").save()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings not set on the session. A query copies them when it starts."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
