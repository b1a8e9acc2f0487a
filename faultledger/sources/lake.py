"""Storage layout of the data lake's tables."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from faultledger.sources.tables import SnapshotTable, TableSet
from faultledger.sources.versioned import VersionedTable

INTERRUPTIONS = "interruptions"
DISCLOSURES = "disclosures"
VOCABULARY = "cause_aliases"


@dataclass(frozen=True)
class Lake:
    """A data lake with all layers under one root, which can be any URI that Spark can write to."""

    spark: SparkSession
    root: str

    def bronze(self, dataset: str = INTERRUPTIONS) -> SnapshotTable:
        """Return the table of daily snapshots for a raw dataset."""
        return SnapshotTable(self.spark, self._path("bronze", dataset))

    def silver(self, dataset: str = INTERRUPTIONS) -> SnapshotTable:
        """Return the table of daily snapshots for a cleaned dataset."""
        return SnapshotTable(self.spark, self._path("silver", dataset))

    def gold(self, name: str = "scorecards") -> TableSet:
        """Return a set of reporting tables that are rebuilt together from one silver snapshot."""
        return TableSet(self.spark, self._path("gold", name))

    def report(self, name: str) -> VersionedTable:
        """Return a report table. Readers see the last committed version until the next write completes."""
        return VersionedTable(self.spark, self._path("reports", name))

    def maintained(self, name: str, *keys: str) -> VersionedTable:
        """Return a table maintained by incremental and streaming jobs."""
        return VersionedTable(self.spark, self._path("maintained", name), keys)

    def stream_folder(self, name: str) -> str:
        """Return the directory for an append-only stream's output and checkpoint."""
        return self._path("streams", name)

    def _path(self, layer: str, name: str) -> str:
        if not name or "/" in name or name.startswith((".", "_")):
            raise ValueError(f"{name!r} cannot be the name of a table")
        return f"{self.root.rstrip('/')}/{layer}/{name}"
