"""Read multiple releases of the outage dataset into one DataFrame, handling schema evolution."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultledger.sources.datasets import (
    MissingColumnsError,
    read_dataset,
    create_small_dataframe,
)
from faultledger.sources.schemas import INTERRUPTIONS_SCHEMA, TIME_COLUMNS

log = logging.getLogger(__name__)

REQUIRED_RELEASE_COLUMNS = ("edb", *TIME_COLUMNS)


class Releases(NamedTuple):
    """The records of the accepted releases, and the reason for each rejected release."""

    records: DataFrame
    refused: dict[str, str]


def read_releases(spark: SparkSession, paths: Mapping[str, str]) -> Releases:
    """Read each named release with its own schema and union them by column name, adding ``release_name``.

    A release missing the company, start or end column is rejected entirely. Other missing columns are null-filled.
    """
    records_df = create_small_dataframe(
        spark, [], f"{INTERRUPTIONS_SCHEMA}, release_name string"
    )
    rejection_reasons = {}
    for name, path in paths.items():
        try:
            release_df = read_dataset(spark, path, REQUIRED_RELEASE_COLUMNS)
        except MissingColumnsError as error:
            log.warning("refused release %s: %s", name, error)
            rejection_reasons[name] = str(error)
        else:
            labelled_df = release_df.withColumn("release_name", F.lit(name))
            records_df = records_df.unionByName(labelled_df, allowMissingColumns=True)
    return Releases(records_df, rejection_reasons)
