"""Per-key interval and time-series operations that Spark has no built-in operator for.

All of them handle skew by splitting hot keys across tasks. Keys must not be null, and the input should be
materialised, as hot key detection scans it more than once.
"""

from collections.abc import Sequence
from datetime import timedelta
from operator import le, lt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultledger.functions.periods import to_micros
from faultledger.operators.skew import route_by_key_size
from faultledger.operators.timelines import (
    BlockedTimeline,
    Timeline,
    apply_over_timelines,
    preceding_max,
    preceding_sum,
)


def with_overlap_group(
    outages: DataFrame, keys: Sequence[str], id_col: str, *, join_touching: bool
) -> DataFrame:
    """Assign each key's overlapping outages to contiguous groups (gaps and islands).

    Adds the group ID as ``spell``: the minimum ``id_col`` among the group's earliest-starting outages. With
    ``join_touching``, an outage that starts exactly when another ends belongs to the same group.
    """
    start = F.col("start_datetime")
    compare = le if join_touching else lt
    overlaps_previous = F.coalesce(compare(start, F.col("open_until")), F.lit(False))
    group_start = F.when(
        ~overlaps_previous, F.struct(start, F.col(id_col).alias("name"))
    )

    def assign_group_ids(df: DataFrame, timeline: Timeline) -> DataFrame:
        df = timeline.with_earlier(df, open_until=preceding_max(F.col("end_datetime")))
        df = timeline.with_earlier(df, spell=preceding_max(group_start))
        return df.withColumn("spell", F.coalesce(group_start, "spell")["name"]).drop(
            "open_until"
        )

    return apply_over_timelines(
        outages, keys, ["start_datetime", id_col], assign_group_ids
    )


def asof_join_latest_marker(
    events: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """As-of join events to markers in the same table, using the timestamp ``at`` and the flag ``is_mark``.

    Returns the non-marker events, with the timestamp of their key's latest marker at or before them as ``mark``.
    Events with no marker within ``tolerance`` are dropped, and the join never duplicates an event.
    """

    def with_latest_marker(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_earlier(
            df, mark=preceding_max(F.when(~F.col("is_other"), F.col("at")))
        )

    # False sorts first, so a marker precedes other events with the same timestamp.
    flagged = events.withColumn("is_other", ~F.col("is_mark")).drop("is_mark")
    is_within_tolerance = F.unix_micros("at") - F.unix_micros("mark") <= to_micros(
        tolerance
    )
    matched = apply_over_timelines(
        flagged, keys, ["at", "is_other"], with_latest_marker
    )
    return matched.filter(F.col("is_other") & is_within_tolerance).drop("is_other")


def compute_event_gaps(
    events: DataFrame, keys: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Compute inter-event gaps and rolling counts over each key's distinct timestamps ``at``.

    Returns one row per event with its keys, the ``gap`` since the previous event in microseconds (null for the
    first), and ``within_reach``: the count of this event and those less than ``lookback`` before it.
    """
    event_time, delta = F.col("at"), F.col("step")

    def compute_with_window(df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys).orderBy(event_time)
        # Subtracting two expanding frames takes linear time, whereas one sliding frame takes quadratic time.
        expired_count = F.count("*").over(
            key_window.rangeBetween(Window.unboundedPreceding, -to_micros(lookback))
        )
        return df.select(
            *keys,
            (event_time - F.lag(event_time).over(key_window)).alias("gap"),
            (F.row_number().over(key_window) - expired_count).alias("within_reach"),
        )

    def compute_with_blocks(df: DataFrame) -> DataFrame:
        # Sweep line: each event emits +1 at its timestamp and -1 when it leaves the lookback window.
        deltas = F.stack(
            F.lit(2), event_time, F.lit(1), event_time + to_micros(lookback), F.lit(-1)
        ).alias("at", "step")
        timeline = BlockedTimeline(keys, ["at", "step"])
        cumulative = timeline.with_earlier(
            timeline.cut(df.select(*keys, deltas)),
            previous=preceding_max(F.when(delta > 0, event_time)),
            count=preceding_sum(delta),
        )
        return cumulative.filter(delta > 0).select(
            *keys,
            (event_time - F.col("previous")).alias("gap"),
            F.coalesce(F.col("count") + 1, F.lit(1)).alias("within_reach"),
        )

    return route_by_key_size(
        events.withColumn("at", F.unix_micros(event_time)),
        keys,
        compute_with_window,
        compute_with_blocks,
    )
