"""Data skew handling: detect hot keys and process them separately.

Most per-key operations are cheapest with a single shuffle that co-locates each key's rows. That fails only when a
key is too large for one task, and skew-tolerant alternatives cost several shuffles, so each key is routed to a
strategy based on its row count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultledger.functions.measures import total
from faultledger.session import shuffle_partitions

Transform = Callable[[DataFrame], DataFrame]

# A key with fewer rows is never worth splitting.
MIN_HOT_ROWS = 5_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
HOT_KEY_SAMPLE_HITS = 100


def route_by_key_size(
    rows: DataFrame,
    keys: Sequence[str],
    ordinary: Transform,
    hot: Transform,
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Apply ``hot`` to the rows of keys that would fill half a shuffle partition, and ``ordinary`` to the rest.

    Both transforms must produce the same result, so routing affects performance only. There are at most two hot
    keys per shuffle partition. ``rows`` is scanned several times and should be materialised. Passing the result
    of ``find_hot_key_hashes`` as ``hot_hashes`` avoids two of those scans.
    """
    hot_hashes = find_hot_key_hashes(rows, keys) if hot_hashes is None else hot_hashes
    if not hot_hashes:
        return ordinary(rows)
    is_hot = F.xxhash64(*keys).isin(list(hot_hashes))
    return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))


def with_group_aggregate(
    rows: DataFrame, keys: Sequence[str], name: str, aggregate: Column
) -> DataFrame:
    """Add column ``name`` with ``aggregate`` computed over the row's whole group. Keys must not be null."""
    return route_by_key_size(
        rows,
        keys,
        ordinary=lambda df: df.withColumn(
            name, aggregate.over(Window.partitionBy(*keys))
        ),
        hot=lambda df: with_hot_group_aggregate(df, keys, name, aggregate),
    )


def with_hot_group_aggregate(
    hot_rows: DataFrame, keys: Sequence[str], name: str, aggregate: Column
) -> DataFrame:
    """Variant of ``with_group_aggregate`` for hot keys only, which are few enough to broadcast one row per key."""
    return hot_rows.join(
        F.broadcast(hot_rows.groupBy(*keys).agg(aggregate.alias(name))), list(keys)
    )


def skew_aware_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot_keys: Sequence[int]
) -> DataFrame:
    """Left-join a ``lookup`` table with unique keys, using a broadcast join to avoid shuffling ``hot_keys`` rows."""
    if not hot_keys:
        return rows.join(lookup, key, "left")
    is_hot = F.coalesce(F.col(key).isin(list(hot_keys)), F.lit(False))
    hot_joined = rows.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), key, "left"
    )
    return rows.filter(~is_hot).join(lookup, key, "left").unionByName(hot_joined)


def hot_key_threshold(spark: SparkSession, table_rows: int) -> float:
    """Return the minimum row count at which a key is hot in a table of ``table_rows`` rows."""
    return max(MIN_HOT_ROWS, table_rows / _max_hot_keys(spark))


def _max_hot_keys(spark: SparkSession) -> int:
    return 2 * shuffle_partitions(spark)


def find_hot_key_hashes(
    rows: DataFrame, keys: Sequence[str], counted: str | None = None
) -> list[int]:
    """Detect hot keys by sampling and return their hashes, most frequent first.

    If ``rows`` is pre-aggregated to one row per key, ``counted`` names its count column and sampling is skipped.
    """
    total_rows = rows.agg(total(counted)).first()[0] if counted else rows.count()
    threshold = hot_key_threshold(rows.sparkSession, total_rows)
    if total_rows < threshold:
        return []
    key_hash = F.xxhash64(*keys).alias("value")
    if counted:
        fraction = 1.0
        key_counts = rows.select(key_hash, F.col(counted).alias("count"))
    else:
        fraction = min(1.0, HOT_KEY_SAMPLE_HITS / threshold)
        key_counts = (
            rows.select(key_hash).sample(fraction, seed=0).groupBy("value").count()
        )
    hot_key_counts = key_counts.filter(F.col("count") >= threshold * fraction).orderBy(
        F.desc("count")
    )
    return [row.value for row in hot_key_counts.take(_max_hot_keys(rows.sparkSession))]
