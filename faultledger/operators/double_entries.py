"""Near-duplicate detection for outages recorded under different identifiers with almost the same times.

Outages are bucketed as points on a (start, end) grid, and points sharing an identifier and cell form a *group*.
Groups within the tolerance of each other are paired, and each point of the smaller group (the probe side) looks up
its nearest match in the larger (the build side). Large groups use a sort-based search, so the cost scales with the
number of points rather than the number of point pairs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultledger.functions.periods import SECOND, floor_divide, to_micros
from faultledger.operators.cleaning import known
from faultledger.operators.skew import route_by_key_size
from faultledger.operators.timelines import (
    Timeline,
    apply_over_timelines,
    preceding_max,
)
from faultledger.session import shuffle_partitions
from faultledger.sources.schemas import FEEDER_KEY
from faultledger.sources.scratch import materialise

TIME_AXES = ("start", "end")
CELL_KEY = [*FEEDER_KEY, "start_cell", "end_cell"]
PAIR_KEY = [*FEEDER_KEY, "identifier_a", "identifier_b"]

# Up to this group size, brute-force comparison is cheaper than sorting.
FEW_POINTS = 64


def near_duplicate_outages(
    outages: DataFrame, tolerance: timedelta = timedelta(seconds=120)
) -> DataFrame:
    """Find identifier pairs whose outages on the same feeder start and end within ``tolerance`` of each other."""
    tolerance_us = to_micros(tolerance)
    # Use the widest cell for which any two end times in the same cell are within the tolerance.
    cell_cols = {
        f"{axis}_cell": floor_divide(F.col(axis), tolerance_us + 1)
        for axis in TIME_AXES
    }
    bucketed = materialise(
        _select_candidate_points(outages, tolerance_us).withColumns(cell_cols)
    )
    bounds = (
        agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
        for axis in TIME_AXES
        for agg_fn in (F.min, F.max)
    )
    groups = bucketed.groupBy(*CELL_KEY, "identifier").agg(
        F.count("*").alias("points"), *bounds
    )
    groups = materialise(groups.withColumn("group", F.monotonically_increasing_id()))
    points = materialise(
        bucketed.join(groups, [*CELL_KEY, "identifier"]).select("group", *TIME_AXES)
    )
    pairs = materialise(
        _find_neighbour_groups(groups, tolerance_us).withColumn(
            "pair", F.monotonically_increasing_id()
        )
    )

    is_large_group = F.col("points") > FEW_POINTS
    probes = pairs.join(points.withColumnRenamed("group", "visitor"), "visitor")
    gaps = _match_brute_force(probes.filter(~is_large_group), points, tolerance_us)
    if not pairs.filter(is_large_group).isEmpty():
        gaps = gaps.union(
            _match_nearest_sorted(probes.filter(is_large_group), points, tolerance_us)
        )
    min_gaps = (
        gaps.filter(F.col("gap") <= tolerance_us)
        .groupBy("pair")
        .agg(F.min("gap").alias("gap"))
    )
    return (
        pairs.join(min_gaps, "pair")
        .groupBy(PAIR_KEY)
        .agg((F.min("gap") / to_micros(SECOND)).alias("start_gap_seconds"))
    )


def _find_neighbour_groups(groups: DataFrame, tolerance_us: int) -> DataFrame:
    """Pair each ``group`` with every smaller group of another identifier whose bounds are within the tolerance.

    ``visitor`` is the ID of the smaller group. ``side`` is 0 if all end times of the two groups match. Otherwise it
    is 1 if the end times of ``group`` are in the next cell, or -1 if they are in the previous cell.
    """
    probe_groups = groups.select(*CELL_KEY, F.struct("*").alias("other"))
    for cell in ("start_cell", "end_cell"):
        probe_groups = probe_groups.withColumn(
            cell, F.explode(F.sequence(F.col(cell) - 1, F.col(cell) + 1))
        )

    def bound_distance(axis: str, left: str, right: str) -> Column:
        left, right = f"{left}_{axis}", f"{right}_{axis}"
        return F.greatest(
            F.col(left) - F.col("other")[right], F.col("other")[left] - F.col(right)
        )

    identifiers = F.col("identifier"), F.col("other.identifier")
    side = F.when(bound_distance("end", "max", "min") <= tolerance_us, 0).otherwise(
        F.col("end_cell") - F.col("other.end_cell")
    )
    return (
        groups.join(probe_groups, CELL_KEY)
        .filter(
            F.struct("other.points", "other.identifier")
            < F.struct("points", "identifier")
        )
        .filter(identifiers[0] != identifiers[1])
        .filter(
            (bound_distance("start", "min", "max") <= tolerance_us)
            & (bound_distance("end", "min", "max") <= tolerance_us)
        )
        .select(
            *FEEDER_KEY,
            F.least(*identifiers).alias("identifier_a"),
            F.greatest(*identifiers).alias("identifier_b"),
            "group",
            "points",
            F.col("other.group").alias("visitor"),
            side.alias("side"),
        )
    )


def _match_brute_force(
    probes: DataFrame, points: DataFrame, tolerance_us: int
) -> DataFrame:
    """Compute the start gap from each probe to every point in the paired group with a matching end time."""
    joined = probes.join(points.toDF("group", "their_start", "their_end"), "group")
    matches = joined.filter(F.abs(F.col("end") - F.col("their_end")) <= tolerance_us)
    return matches.select(
        "pair", F.abs(F.col("start") - F.col("their_start")).alias("gap")
    )


def _match_nearest_sorted(
    probes: DataFrame, points: DataFrame, tolerance_us: int
) -> DataFrame:
    """Compute the start gaps from each probe to the nearest earlier and later build point with a matching end time.

    End times in adjacent cells match if the later one has the smaller offset within its cell, i.e. it has a 0 at
    the highest bit where the two offsets differ. Each point is therefore exploded into one bucket (``lane``) per
    candidate bit, keyed by the prefix of higher bits. All end times in a bucket match, so only the start times need
    to be compared.
    """
    side = F.col("side")
    bit = F.col("bit")
    start = F.col("start")
    build_points = points.join(probes.select("group", "side").distinct(), "group")
    combined = build_points.unionByName(
        probes.select(*build_points.columns, "pair"), allowMissingColumns=True
    )
    is_build_side = F.col("pair").isNull()
    high_bits = F.call_function(
        "shiftright", F.pmod("end", F.lit(tolerance_us + 1)), bit
    )
    exploded = (
        combined.repartition(shuffle_partitions(combined.sparkSession))
        .withColumn(
            "bit",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(side == 0, 0).otherwise(tolerance_us.bit_length())
                )
            ),
        )
        .filter((side == 0) | ((high_bits % 2 == 0) == (is_build_side == (side == 1))))
        .withColumn("direction", F.explode(F.lit([1, -1])))
        .withColumns(
            {
                "lane": F.shiftright(high_bits, 1) * side,
                "start": start * F.col("direction"),
            }
        )
    )

    def with_nearest_start(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_earlier(
            df, nearest=preceding_max(F.when(is_build_side, start))
        )

    bucket_key = ["group", "side", "bit", "lane", "direction"]
    matches = apply_over_timelines(
        materialise(exploded.drop("end")),
        bucket_key,
        ["start", "pair"],
        with_nearest_start,
    )
    return matches.filter(~is_build_side).select(
        "pair", (start - F.col("nearest")).alias("gap")
    )


def _select_candidate_points(outages: DataFrame, tolerance_us: int) -> DataFrame:
    """Return distinct points in microseconds, pruning most that have no neighbour starting within the tolerance."""
    points = known(outages, *FEEDER_KEY, "interruption_identifier").select(
        *FEEDER_KEY,
        F.col("interruption_identifier").alias("identifier"),
        F.unix_micros("start_datetime").alias("start"),
        F.unix_micros("end_datetime").alias("end"),
    )

    def drop_isolated(df: DataFrame) -> DataFrame:
        start = F.col("start")
        feeder_window = Window.partitionBy(*FEEDER_KEY).orderBy("start")
        nearest_gap = F.least(
            start - F.lag(start).over(feeder_window),
            F.lead(start).over(feeder_window) - start,
        )
        return (
            df.withColumn("nearest", nearest_gap)
            .filter(F.col("nearest") <= tolerance_us)
            .drop("nearest")
        )

    # Skip pruning for hot feeder keys: nearly every point has a neighbour, so the sort is not worth its cost.
    return route_by_key_size(
        materialise(points.distinct()),
        FEEDER_KEY,
        ordinary=drop_isolated,
        hot=lambda df: df,
    )
