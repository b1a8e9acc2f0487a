"""Build and publish the outage star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from faultledger.operators.star_schema import (
    DIMENSION_KEYS,
    check_referential_integrity,
    build_star_schema,
)
from faultledger.sources.lake import Lake
from faultledger.sources.tables import TableSet


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact row does not match exactly one row in a dimension table."""


def outage_mart_tables(lake: Lake) -> TableSet:
    """Return the mart's fact table and its three dimension tables."""
    return lake.gold("outage_mart")


def build_mart(lake: Lake, outages: DataFrame, disclosures: DataFrame) -> None:
    """Replace all four tables atomically, provided the written data passes ``require_sound_references``."""
    outage_mart_tables(lake).publish(
        build_star_schema(outages, disclosures), require_sound_references
    )


def require_sound_references(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ReferentialIntegrityError`` unless every fact row matches exactly one row in each dimension."""
    failed_dimensions = {
        row.dimension
        for row in check_referential_integrity(tables)
        .select("dimension")
        .distinct()
        .collect()
    }
    for dimension in DIMENSION_KEYS:
        if dimension in failed_dimensions:
            raise ReferentialIntegrityError(
                f"some outages find no row, or several, in {dimension}"
            )
