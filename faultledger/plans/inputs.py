"""Resolve the input tables and output lake of a query."""

import logging
import re
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from faultledger.jobs.ingest import read_stored_loads
from faultledger.operators.cleaning import clean_outages
from faultledger.operators.disclosures import pivot_feeder_measures
from faultledger.operators.standard_causes import standard_vocabulary
from faultledger.sources import files
from faultledger.sources.datasets import dataset_fingerprint, read_dataset
from faultledger.sources.lake import DISCLOSURES, INTERRUPTIONS, VOCABULARY, Lake
from faultledger.sources.schemas import LINEAGE_COLUMNS, VOCABULARY_SCHEMA
from faultledger.sources.scratch import new_scratch_folder

log = logging.getLogger(__name__)

LOADS = "interruption_loads"
ALIAS_EDITS = "alias_edits"
FILINGS = "interruption_filings"
LIMITS = "reliability_limits"

# Default snapshot date used when queries write published data to the lake.
PUBLICATION_DAY = date(2026, 6, 9)


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in a data directory.

    In a directory of published tables (``<name>.parquet``), outages are cleaned on read. In a lake they are read
    from silver, which saves every query the full-row deduplication shuffle. All lake tables are read as of one
    snapshot date: the date given to ``lake_as_of``, else the latest silver date, else the latest bronze date.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a published table."""
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def records(self) -> DataFrame:
        """Read the raw outage dataset."""
        return self._published(INTERRUPTIONS)

    def disclosures(self) -> DataFrame:
        """Read the raw annual disclosures."""
        return self._published(DISCLOSURES)

    def figures(self, *measures: str) -> DataFrame:
        """Return the latest disclosed amounts of the given measures, per feeder and year."""
        return pivot_feeder_measures(self.disclosures(), measures)

    def loads(self) -> DataFrame:
        """Read successive loads of the outage dataset, identified by ``ingested_at``; in a lake, its snapshots."""
        if self._has_bronze:
            return read_stored_loads(self._lake, until=self._named_day or date.max)
        return read_dataset(self.spark, self.path(LOADS), required=["ingested_at"])

    def alias_edits(self) -> DataFrame:
        """Read the manual edits that have not yet been merged into the vocabulary."""
        return read_dataset(self.spark, self.path(ALIAS_EDITS))

    def receipts(self) -> DataFrame:
        """Read the regulator's log of when each record was received."""
        return read_dataset(self.spark, self.path(FILINGS))

    def limits(self) -> DataFrame:
        """The regulator's yearly limits on each company's unplanned outages."""
        return read_dataset(self.spark, self.path(LIMITS))

    def vocabulary(self) -> DataFrame:
        """Read the directory's cause vocabulary, falling back to the built-in one."""
        if self._has_silver:
            return self._lake.silver(VOCABULARY).snapshot(self._day).read()
        if not files.exists(self.spark, self.path(VOCABULARY)):
            log.info(
                "no %s in %s, so using the built-in vocabulary", VOCABULARY, self.folder
            )
            return standard_vocabulary(self.spark)
        return self.spark.read.schema(VOCABULARY_SCHEMA).parquet(self.path(VOCABULARY))

    def outages(self, categorised: bool = False) -> DataFrame:
        """Return the cleaned outages. ``cause_normalised`` is only guaranteed to exist if ``categorised`` is true."""
        if self._has_silver and not self._is_silver_outdated:
            return self._lake.silver().snapshot(self._day).read()
        return clean_outages(self.records(), self.vocabulary() if categorised else None)

    def identity(self) -> str:
        """Return a fingerprint that changes whenever the outage records or the vocabulary change."""
        if self._has_bronze:
            snapshots = (
                table.snapshot(self._day)
                for table in (self._lake.bronze(), self._lake.silver(VOCABULARY))
            )
            return "; ".join(
                snapshot.receipt()["id"]
                for snapshot in snapshots
                if snapshot.is_finished()
            )
        paths = [
            path
            for path in map(self.path, (INTERRUPTIONS, VOCABULARY))
            if files.exists(self.spark, path)
        ]
        return "; ".join(dataset_fingerprint(self.spark, path) for path in paths)

    def _published(self, dataset: str) -> DataFrame:
        if self._has_bronze:
            return (
                self._lake.bronze(dataset)
                .snapshot(self._day)
                .read()
                .drop(*LINEAGE_COLUMNS)
            )
        return read_dataset(self.spark, self.path(dataset))

    @property
    def _named_day(self) -> date | None:
        date_match = re.search(r"@(\d{4}-\d\d-\d\d)$", self.folder)
        return date.fromisoformat(date_match[1]) if date_match else None

    @property
    def _lake(self) -> Lake:
        return Lake(self.spark, self.folder.removesuffix(f"@{self._named_day}"))

    @cached_property
    def _day(self) -> date | None:
        return (
            self._named_day
            or self._lake.silver().latest_day()
            or self._lake.bronze().latest_day()
        )

    @cached_property
    def _has_bronze(self) -> bool:
        return self._day is not None and self._lake.bronze().latest_day() is not None

    @cached_property
    def _has_silver(self) -> bool:
        return (
            self._day is not None
            and self._lake.silver().snapshot(self._day).is_finished()
        )

    @property
    def _is_silver_outdated(self) -> bool:
        """Whether the bronze snapshot was overwritten after the silver snapshot was built from it."""
        bronze, silver = (
            table.snapshot(self._day)
            for table in (self._lake.bronze(), self._lake.silver())
        )
        return (
            "built_from" in silver.receipt()
            and bronze.is_finished()
            and not silver.is_built_from(bronze)
        )


def lake_as_of(root: str, snapshot_date: date) -> str:
    """Return a time-travel path to the lake as of ``snapshot_date``, usable as any query's data directory."""
    return f"{root}@{snapshot_date.isoformat()}"


def get_output_lake(spark: SparkSession, root: str | None) -> Lake:
    """Return the lake at ``root``, defaulting to a new lake in the shared scratch directory."""
    return Lake(spark, root or new_scratch_folder(spark, "lake"))
