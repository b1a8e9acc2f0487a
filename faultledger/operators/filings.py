"""Outage filing delays per company, measured from the regulator's receipt log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultledger.functions.measures import total
from faultledger.functions.periods import (
    HOUR,
    Period,
    to_micros,
    month_label,
    month_number,
)
from faultledger.operators.cleaning import known
from faultledger.operators.quantiles import histogram_quantile
from faultledger.operators.timelines import (
    Timeline,
    apply_over_timelines,
    preceding_sum,
)
from faultledger.sources.scratch import materialise

# Columns that match a receipt to its record. Matching is null-safe, and several records may share one key.
RECEIPT_KEY = ["edb", "interruption_identifier", "feeder_id", "start_datetime"]
COMPANY_MONTH_KEY = ["edb", "month"]

# Outages that started more than this many months before the cut-off are assumed to be almost all filed, so they
# provide the baseline delay distribution.
SETTLED_MONTHS = 12


def filing_delay(outages: DataFrame, receipts: DataFrame, cut_off: str) -> DataFrame:
    """Compute filing delays and the share unfiled at the start of month ``cut_off``, per company and start month.

    An outage's filing time is its earliest receipt at or after its start. ``outstanding_share`` relies on receipts
    that arrive after the cut-off. ``expected_outstanding_share`` estimates it from data available at the cut-off, as
    the share of the company's settled outages (see ``SETTLED_MONTHS``) that took at least as many months to file.
    """
    cut_off_month = Period.of(cut_off, cut_off).first
    month = F.col("month")
    lag = F.col("lag")
    row_count = F.col("rows")
    delays = materialise(_compute_filing_delays(outages, receipts))
    lag_counts = materialise(
        delays.groupBy(*COMPANY_MONTH_KEY, lag).agg(F.sum(row_count).alias("rows"))
    )
    filed_count = total(F.when(lag.isNotNull(), row_count))
    monthly_stats = lag_counts.groupBy(COMPANY_MONTH_KEY).agg(
        filed_count.alias("filed_rows"),
        total(F.when(lag.isNull(), row_count)).alias("unmatched_rows"),
        F.try_divide(
            total(F.when(month + lag >= cut_off_month, row_count)), filed_count
        ).alias("outstanding_share"),
    )
    settled_histograms = (
        lag_counts.filter(
            (month + lag < cut_off_month) & (month < cut_off_month - SETTLED_MONTHS)
        )
        .groupBy("edb", lag)
        .agg(F.sum(row_count).alias("rows"))
        .groupBy("edb")
        .agg(F.collect_list(F.struct(lag, row_count)).alias("settled"))
    )

    def count_with_min_lag(min_lag: Column) -> Column:
        tail_buckets = F.filter("settled", lambda bucket: bucket["lag"] >= min_lag)
        return F.aggregate(
            tail_buckets, F.lit(0.0), lambda acc, bucket: acc + bucket["rows"]
        )

    expected_share = F.try_divide(
        count_with_min_lag(cut_off_month - month), count_with_min_lag(F.lit(0))
    )
    return (
        monthly_stats.join(
            _compute_delay_quantiles(delays, monthly_stats), COMPANY_MONTH_KEY, "left"
        )
        .join(settled_histograms, "edb", "left")
        .withColumn("expected_outstanding_share", expected_share)
        .select(
            "edb",
            month_label(month).alias("month"),
            "filed_rows",
            "unmatched_rows",
            "median_delay_hours",
            "p90_delay_hours",
            "outstanding_share",
            "expected_outstanding_share",
        )
    )


def _compute_filing_delays(outages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute each receipt key's outage count (``rows``) and, if filed, ``delay`` (microseconds) and ``lag`` (months).

    The tables are unioned and aggregated rather than joined, which avoids a many-to-many fan-out on duplicate keys.
    """
    start = F.col("start_datetime")
    filed_at = F.col("filed_at")
    valid_receipts = receipts.filter(filed_at >= start).select(*RECEIPT_KEY, filed_at)
    return (
        known(
            outages.select(RECEIPT_KEY).unionByName(
                valid_receipts, allowMissingColumns=True
            ),
            "edb",
        )
        .groupBy(RECEIPT_KEY)
        .agg(
            F.count_if(filed_at.isNull()).alias("rows"),
            F.min(filed_at).alias("filed_at"),
        )
        .filter(F.col("rows") > 0)
        .select(
            "edb",
            month_number(start).alias("month"),
            "rows",
            (F.unix_micros(filed_at) - F.unix_micros(start)).alias("delay"),
            (month_number(filed_at) - month_number(start)).alias("lag"),
        )
    )


def _compute_delay_quantiles(delays: DataFrame, monthly_stats: DataFrame) -> DataFrame:
    def with_preceding_count(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_earlier(df, quicker=preceding_sum(F.col("rows")))

    return (
        apply_over_timelines(
            known(delays, "delay"), COMPANY_MONTH_KEY, ["delay"], with_preceding_count
        )
        .withColumn("running_rows", F.col("rows") + F.zeroifnull("quicker"))
        .join(
            monthly_stats.select(
                *COMPANY_MONTH_KEY, F.col("filed_rows").alias("overall_rows")
            ),
            COMPANY_MONTH_KEY,
        )
        .groupBy(COMPANY_MONTH_KEY)
        .agg(
            (histogram_quantile(0.5, "delay") / to_micros(HOUR)).alias(
                "median_delay_hours"
            ),
            (histogram_quantile(0.9, "delay") / to_micros(HOUR)).alias(
                "p90_delay_hours"
            ),
        )
    )
