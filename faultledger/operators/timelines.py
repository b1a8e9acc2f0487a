"""Running aggregates over the preceding rows of each key, with skew handling.

``Timeline`` uses one window partition per key. ``BlockedTimeline`` returns the same results and scales to hot keys:
it splits the rows into evenly sized blocks and joins each block to one row that aggregates all preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultledger.operators.skew import route_by_key_size
from faultledger.session import shuffle_partitions
from faultledger.sources.scratch import materialise

BLOCK_COLUMN = "_even_block"


class PrecedingAggregate(NamedTuple):
    """A ``value`` to ``aggregate`` over preceding rows, with a function to ``combine`` two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_max(value: Column) -> PrecedingAggregate:
    """Return an aggregate for the maximum over preceding rows, which is null if there are none."""
    return PrecedingAggregate(value, F.max, F.greatest)


def preceding_sum(value: Column) -> PrecedingAggregate:
    """Return an aggregate for the sum over preceding rows, which is null if there are none."""
    return PrecedingAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys``, which must be non-null, and sorted ascending by the ``order`` columns."""

    keys: Sequence[str]
    order: Sequence[str]

    def with_earlier(
        self, rows: DataFrame, **aggregates: PrecedingAggregate
    ) -> DataFrame:
        """Add a column for each of the ``aggregates``, computed over the preceding rows."""
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return rows.withColumns(
            {
                name: spec.aggregate(spec.value).over(preceding_window)
                for name, spec in aggregates.items()
            }
        )


class BlockedTimeline(Timeline):
    """A timeline over rows that have been split into blocks by ``cut``.

    Its shuffles set an explicit partition count. Otherwise Spark would size partitions by compressed bytes, and
    the rows of a hot key compress so well that the blocks would be coalesced again.
    """

    def cut(self, rows: DataFrame) -> DataFrame:
        """Materialise the rows with a ``BLOCK_COLUMN`` ID that is non-decreasing in timeline order.

        Range partitioning keeps the blocks evenly sized regardless of skew. The source partition ID acts as a
        tiebreaker, so even rows with the same timestamp are spread across blocks.
        """
        block_id_column = {BLOCK_COLUMN: F.spark_partition_id()}
        num_blocks = shuffle_partitions(rows.sparkSession)
        partitioned_df = rows.withColumns(block_id_column).repartitionByRange(
            num_blocks, *self.keys, *self.order, BLOCK_COLUMN
        )
        return materialise(partitioned_df.withColumns(block_id_column))

    def with_earlier(
        self, rows: DataFrame, **aggregates: PrecedingAggregate
    ) -> DataFrame:
        block_keys = [*self.keys, BLOCK_COLUMN]
        carry_aggregates = {
            f"_carried_{name}": spec for name, spec in aggregates.items()
        }
        block_totals = rows.groupBy(block_keys).agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in carry_aggregates.items()
            )
        )
        preceding_totals = Timeline(self.keys, [BLOCK_COLUMN]).with_earlier(
            block_totals,
            **{
                name: spec._replace(value=F.col(name))
                for name, spec in carry_aggregates.items()
            },
        )
        repartitioned_df = rows.repartition(
            shuffle_partitions(rows.sparkSession), *block_keys
        )
        within_block_df = Timeline(block_keys, self.order).with_earlier(
            repartitioned_df, **aggregates
        )
        combined_columns = {
            name: spec.combine(F.col(f"_carried_{name}"), F.col(name))
            for name, spec in aggregates.items()
        }
        return (
            within_block_df.join(preceding_totals, block_keys)
            .withColumns(combined_columns)
            .drop(*carry_aggregates)
        )


def apply_over_timelines(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Apply ``transform`` with a ``Timeline`` for non-skewed keys and a ``BlockedTimeline`` for hot keys.

    Pass a precomputed ``find_hot_key_hashes`` result as ``hot_hashes`` to avoid two extra scans.
    """
    blocked_timeline = BlockedTimeline(keys, order_by)
    return route_by_key_size(
        rows,
        keys,
        ordinary=lambda df: transform(df, Timeline(keys, order_by)),
        hot=lambda df: transform(blocked_timeline.cut(df), blocked_timeline).drop(
            BLOCK_COLUMN
        ),
        hot_hashes=hot_hashes,
    )
