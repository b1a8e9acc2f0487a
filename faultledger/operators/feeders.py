"""Feeder-level reliability: worst performers, repeat failures, downtime and concurrent outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultledger.functions.measures import total
from faultledger.functions.periods import (
    FULL_YEAR_DAYS,
    HOUR,
    MINUTE,
    days_covered,
    elapsed_time,
    to_micros,
    month_label,
    month_number,
    reporting_year,
    utc_date,
)
from faultledger.operators.cleaning import faults, has_planning_label, known
from faultledger.operators.intervals import (
    compute_event_gaps,
    asof_join_latest_marker,
    with_overlap_group,
)
from faultledger.operators.quantiles import histogram_quantile
from faultledger.operators.timelines import (
    Timeline,
    apply_over_timelines,
    preceding_sum,
)
from faultledger.sources.schemas import FEEDER_KEY, TIME_COLUMNS
from faultledger.sources.scratch import materialise

REPEAT_FAULT_WINDOW = timedelta(hours=24)
FAULT_CLUSTER_WINDOW = timedelta(days=30)


def worst_feeders(outages: DataFrame, count: int = 10) -> DataFrame:
    """Return each company's top ``count`` feeders by unplanned SAIDI.

    Spark applies the row-number limit in each task before the shuffle, so no single task has to process all of
    a company's feeders.
    """
    rank_window = Window.partitionBy("edb").orderBy(F.desc("total_saidi"), "feeder_id")
    return (
        faults(outages, *FEEDER_KEY)
        .groupBy(*FEEDER_KEY)
        .agg(
            F.count("*").alias("faults"),
            total("saidi_value").alias("total_saidi"),
            total("customers_interrupted").alias("customers_interrupted"),
        )
        .withColumn("row_order", F.row_number().over(rank_window))
        .filter(F.col("row_order") <= count)
        .withColumn("row_order", F.col("row_order").cast("long"))
    )


def chronic_feeders(
    outages: DataFrame, count: int = 10, min_years: int = 2
) -> DataFrame:
    """Return feeders in their company's top ``count`` by fault count in at least ``min_years`` reporting years.

    A single storm can explain one bad year, whereas repeated bad years indicate a need for investment. ``is_chronic``
    is true if the feeder ranked in at least ``min_years`` years that the data fully covers; feeders that qualify only
    with partial years are returned unflagged. If a tie at the cutoff would exceed ``count``, all tied feeders are
    excluded for that year. ``faults`` covers only the years in which the feeder ranked.
    """
    day = utc_date("start_datetime")
    is_full_year = F.col("is_full")
    feeder_years = materialise(
        known(outages, "edb")
        .groupBy(
            *FEEDER_KEY, reporting_year(month_number("start_datetime")).alias("year")
        )
        .agg(
            F.count_if("is_unplanned").alias("faults"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    date_bounds = map(
        F.lit, feeder_years.agg(F.min("first_day"), F.max("last_day")).first()
    )
    year_window = Window.partitionBy("edb", "year")
    max_excluded_faults = F.max(
        F.when(F.col("place") > count, F.col("faults")).otherwise(0)
    ).over(year_window)
    return (
        known(feeder_years, "feeder_id")
        .withColumn("place", F.row_number().over(year_window.orderBy(F.desc("faults"))))
        .filter(F.col("place") <= count + 1)
        .withColumn("first_left_off", max_excluded_faults)
        .filter(F.col("faults") > F.col("first_left_off"))
        .withColumn(
            "is_full", days_covered(F.col("year"), *date_bounds) >= FULL_YEAR_DAYS
        )
        .groupBy(*FEEDER_KEY)
        .agg(
            F.count_if(is_full_year).alias("full_years_listed"),
            F.count_if(~is_full_year).alias("part_years_listed"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("faults").alias("faults"),
        )
        .filter(F.col("full_years_listed") + F.col("part_years_listed") >= min_years)
        .withColumn("is_chronic", F.col("full_years_listed") >= min_years)
    )


def feeder_repeat_faults(outages: DataFrame) -> DataFrame:
    """Compute each feeder's failure count, median time between failures, 24-hour repeats and rolling 30-day peak.

    Faults with the same start time count as one failure. A feeder's gaps sum to at most the time span of the data,
    so there are few distinct gap values regardless of row count, and their histogram fits in one window partition.
    """
    gap = F.col("gap")
    gap_window = Window.partitionBy(*FEEDER_KEY).orderBy("gap")
    unbounded_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    failures = (
        faults(outages, *FEEDER_KEY)
        .select(*FEEDER_KEY, F.col("start_datetime").alias("at"))
        .distinct()
    )
    return (
        compute_event_gaps(materialise(failures), FEEDER_KEY, FAULT_CLUSTER_WINDOW)
        .groupBy(*FEEDER_KEY, gap)
        .agg(F.count(gap).alias("rows"), F.max("within_reach").alias("within_reach"))
        .withColumns(
            {
                "running_rows": F.sum("rows").over(gap_window),
                "overall_rows": F.sum("rows").over(unbounded_window),
            }
        )
        .groupBy(*FEEDER_KEY)
        .agg(
            (F.sum("rows") + 1).alias("failures"),
            (histogram_quantile(0.5, "gap") / to_micros(HOUR)).alias(
                "median_gap_hours"
            ),
            total(F.when(gap <= to_micros(REPEAT_FAULT_WINDOW), F.col("rows"))).alias(
                "repeats_within_24h"
            ),
            F.max("within_reach").alias("max_in_30_days"),
        )
    )


def feeder_downtime(outages: DataFrame) -> DataFrame:
    """Merge each feeder's overlapping or adjacent outages into continuous intervals to avoid double counting."""
    feeder_outages = materialise(
        known(outages, *FEEDER_KEY).select(*FEEDER_KEY, *TIME_COLUMNS)
    )
    return (
        with_overlap_group(
            feeder_outages, FEEDER_KEY, "start_datetime", join_touching=True
        )
        .groupBy(*FEEDER_KEY, F.col("spell").alias("spell_start"))
        .agg(F.max("end_datetime").alias("spell_end"), F.count("*").alias("outages"))
        .withColumn("spell_minutes", elapsed_time("spell_start", "spell_end", MINUTE))
    )


def faults_after_planned_work(
    outages: DataFrame, within: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Return faults that started at most ``within`` after planned work ended on the same feeder."""
    is_planned = has_planning_label("planned")
    events = known(
        outages.filter(is_planned | F.col("is_unplanned")), *FEEDER_KEY
    ).select(
        *FEEDER_KEY,
        "interruption_identifier",
        F.when(is_planned, F.col("end_datetime"))
        .otherwise(F.col("start_datetime"))
        .alias("at"),
        is_planned.alias("is_mark"),
    )
    return (
        asof_join_latest_marker(materialise(events), FEEDER_KEY, within)
        .withColumnsRenamed({"at": "start_datetime", "mark": "work_end"})
        .withColumn(
            "hours_since_work", elapsed_time("work_end", "start_datetime", HOUR)
        )
    )


def peak_concurrent_outages(outages: DataFrame) -> DataFrame:
    """Compute each company's monthly peaks of concurrent faults and of customers without supply.

    A sweep line keeps running totals over start and end events, and peaks are evaluated at fault start times. A large
    company's timeline is split into equal-sized blocks, so a burst of faults on a storm day does not cause skew.
    """
    customers = F.coalesce("customers_interrupted", F.lit(0)).cast("long")
    boundary_events = F.stack(
        F.lit(2),
        *(F.col("start_datetime"), F.lit(1), customers),
        *(F.col("end_datetime"), F.lit(-1), -customers),
    )
    deltas = (
        faults(outages, "edb")
        .select("edb", boundary_events.alias("at", "faults", "customers"))
        .groupBy("edb", "at")
        .agg(
            F.max("faults").alias("started"),
            F.sum("faults").alias("faults"),
            F.sum("customers").alias("customers"),
        )
    )

    def with_preceding_totals(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_earlier(
            df,
            faults_before=preceding_sum(F.col("faults")),
            customers_before=preceding_sum(F.col("customers")),
        )

    active_faults, customers_out = (
        F.col(name) + F.zeroifnull(f"{name}_before") for name in ("faults", "customers")
    )
    return (
        apply_over_timelines(
            materialise(deltas), ["edb"], ["at"], with_preceding_totals
        )
        .filter(F.col("started") > 0)
        .groupBy("edb", month_number("at").alias("month"))
        .agg(
            F.max(active_faults).alias("peak_faults"),
            F.min(F.struct(-active_faults, "at"))["at"].alias("peak_at"),
            F.max(customers_out).alias("peak_customers"),
        )
        .withColumn("month", month_label(F.col("month")))
    )
