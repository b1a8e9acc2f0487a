"""Queries over feeder and company outage histories."""

from pyspark.sql import DataFrame, SparkSession

from faultledger.operators import feeders, incidents
from faultledger.plans.inputs import Inputs


def worst_feeders(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each company's top feeders by unplanned SAIDI."""
    return feeders.worst_feeders(Inputs(spark, data_dir).outages(), count)


def chronic_feeders(
    spark: SparkSession, data_dir: str, count: int = 10, min_years: int = 2
) -> DataFrame:
    """Return feeders that ranked among their company's most fault-prone in at least ``min_years`` years."""
    return feeders.chronic_feeders(Inputs(spark, data_dir).outages(), count, min_years)


def feeder_repeat_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feeder's time between failures, rapid repeat faults and worst 30-day window."""
    return feeders.feeder_repeat_faults(Inputs(spark, data_dir).outages())


def feeder_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each feeder's overlapping outages into continuous downtime intervals."""
    return feeders.feeder_downtime(Inputs(spark, data_dir).outages())


def faults_after_planned_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find faults that started within a week after planned work ended on the same feeder."""
    return feeders.faults_after_planned_work(Inputs(spark, data_dir).outages())


def peak_concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's monthly peaks of concurrent faults and interrupted customers."""
    return feeders.peak_concurrent_outages(Inputs(spark, data_dir).outages())


def incident_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link outages into incidents by shared identifier or overlapping intervals on the same feeder."""
    return incidents.link_incidents(Inputs(spark, data_dir).outages())
