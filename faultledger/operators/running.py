"""Parallel running sums (prefix sums) for low-cardinality keys, such as company, whose groups are very large.

A plain window sends a whole group to one task. Instead, each group is split into blocks and each block is
aggregated to one row. The group-level window runs over those rows only, and the result is joined back by block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    block_id: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``running_<m>`` and the group total ``overall_<m>`` for each measure.

    ``order_by`` must be unique within a group and ``block_id`` must be non-decreasing in that order, such as the
    day of a timestamp. Keys, block IDs and measures must not be null.
    """
    # With a nullable block ID, Spark would filter only one side of the join and so compute ``df`` twice.
    with_block_id = df.withColumn("_block", F.coalesce(block_id, F.lit(0)))
    group_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        with_block_id.groupBy(*keys, "_block")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            "_block",
            *(
                F.sum(name).over(preceding_blocks).alias(f"running_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(all_blocks).alias(f"overall_{name}")
                for name in measures
            ),
        )
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Sum before the join so that rows are shuffled and sorted only once, and without the offset columns.
    local_sums = {
        f"_within_{name}": F.sum(name).over(block_window) for name in measures
    }
    running_sums = {
        f"running_{name}": _add_partial_sums(
            F.coalesce(f"running_{name}", F.lit(0)),
            F.col(f"_within_{name}"),
            df.schema[name],
        )
        for name in measures
    }
    return (
        with_block_id.withColumns(local_sums)
        .join(block_offsets, [*keys, "_block"])
        .withColumns(running_sums)
        .drop("_block", *local_sums)
    )


def _add_partial_sums(left: Column, right: Column, field: StructField) -> Column:
    if not isinstance(field.dataType, DecimalType):
        return left + right
    # Spark reduces the scale by one when adding two maximum-precision decimals.
    narrower_type = DecimalType(37, field.dataType.scale)
    return left.cast(narrower_type) + right.cast(narrower_type)
