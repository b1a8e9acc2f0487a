"""Parquet tables that use a manifest to mark a write as committed.

The last step of every write is a small JSON manifest next to the data. It holds a write id, the schema,
and any job metadata, such as audit counts or the id of the upstream table. A directory without a manifest
is incomplete: readers reject it and restarted jobs rewrite it.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultledger.session import run_concurrently
from faultledger.sources import files
from faultledger.sources.datasets import create_small_dataframe

MANIFEST_FILE = "_receipt.json"
EXPIRY_MARKER_FILE = "_expired"
COMPACTED_FOLDER = "_merged"

ANY_SIZE = range(1 << 62)

Tables = Mapping[str, DataFrame]


class MissingTableError(LookupError):
    """Raised when a table was never written or its write was not committed."""


@dataclass(frozen=True)
class Table:
    """A Parquet directory that is fully overwritten on every write."""

    spark: SparkSession
    path: str

    def write(
        self, rows: DataFrame, observation: Observation | None = None, **metadata: Any
    ) -> None:
        """Overwrite the table, recording ``metadata`` and the ``observation`` metrics in the manifest."""
        self._store(rows)
        metrics = observation.get if observation else {}
        manifest = {
            "id": uuid.uuid4().hex,
            "schema": rows.schema.jsonValue(),
            **metrics,
            **metadata,
        }
        files.write_text(
            self.spark, f"{self.path}/{MANIFEST_FILE}", json.dumps(manifest)
        )

    def read(self) -> DataFrame:
        """Read the table using the schema in its manifest."""
        return self.spark.read.schema(
            StructType.fromJson(self.receipt()["schema"])
        ).parquet(self.path)

    def receipt(self) -> dict[str, Any]:
        """Return the manifest of the last committed write."""
        text = files.read_text(self.spark, f"{self.path}/{MANIFEST_FILE}")
        if text is None:
            raise MissingTableError(f"no finished table at {self.path}")
        return json.loads(text)

    def is_finished(self) -> bool:
        """Return whether a write has been committed."""
        return files.exists(self.spark, f"{self.path}/{MANIFEST_FILE}")

    def is_built_from(self, upstream: "Table") -> bool:
        """Return whether the table is committed and was built from the latest write of ``upstream``."""
        return (
            self.is_finished()
            and self.receipt().get("built_from") == upstream.receipt()["id"]
        )

    def _store(self, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self.path)


@dataclass(frozen=True)
class DataFiles:
    """Parquet files selected by a file size range per directory. Spark does not open the other files."""

    spark: SparkSession
    schema: StructType | str
    sizes: Mapping[str, range]

    @property
    def rows(self) -> DataFrame:
        """The contents of the selected files."""
        return self._load(self.spark.read.schema(self.schema).format("parquet"))

    @property
    def listing(self) -> DataFrame:
        """The ``path`` and ``length`` of each file."""
        return self._load(self.spark.read.format("binaryFile")).select("path", "length")

    def _load(self, reader: DataFrameReader) -> DataFrame:
        def load_folder(folder: str, size_range: range) -> DataFrame:
            df = reader.load(folder)
            if size_range == ANY_SIZE:
                return df
            return df.filter(
                df.metadataColumn("_metadata")["file_size"].between(
                    size_range.start, size_range.stop - 1
                )
            )

        return reduce(
            DataFrame.union, (load_folder(*item) for item in self.sizes.items())
        )


@dataclass(frozen=True)
class Snapshot(Table):
    """One partition of a date-partitioned table. Existing rows stay in place until the new ones are all written.

    Maintenance only adds files: an expiry marker, or compacted files that supersede all files below a size
    threshold. Rewriting the partition resets both.
    """

    day: date

    def read(self) -> DataFrame:
        """Read the snapshot's active data files."""
        return self.data_files().rows

    def is_finished(self) -> bool:
        """Return whether the snapshot is committed and has not expired."""
        return super().is_finished() and not self.is_expired()

    def is_expired(self) -> bool:
        """Return whether the snapshot is marked as expired."""
        return files.exists(self.spark, f"{self.path}/{EXPIRY_MARKER_FILE}")

    def expire(self) -> None:
        """Mark the snapshot as expired without deleting its files."""
        files.write_text(self.spark, f"{self.path}/{EXPIRY_MARKER_FILE}", "")

    def data_files(self, schema_ddl: str | None = None) -> DataFiles:
        """Return the active data files, to be read with all columns or only those in ``schema_ddl``."""
        return self._files(ANY_SIZE.stop, schema_ddl)

    def small_files(self, size_threshold: int) -> DataFiles:
        """Return the files to compact: previously compacted files and any others under ``size_threshold`` bytes."""
        return self._files(size_threshold)

    def merged_below(self) -> int:
        """Return the size threshold below which the original files were compacted, or 0 if never compacted."""
        compaction = self._merges.current()
        return compaction.receipt()["below"] if compaction.is_finished() else 0

    def replace_small_files(
        self,
        size_threshold: int,
        rows: DataFrame,
        validate: Callable[[DataFrame], None],
    ) -> None:
        """Replace the ``small_files`` with ``rows``, unless ``validate`` raises on the written data."""
        self._merges.publish(
            {"rows": rows},
            lambda written: validate(written["rows"]),
            below=size_threshold,
        )

    def obsolete_files(self) -> DataFrame:
        """Return the ``path`` and ``length`` of the data files that are no longer active."""
        folders = [
            folder
            for folder in (self.path, self._merges.path)
            if files.exists(self.spark, folder)
        ]
        files_df = self.spark.read.load(
            folders, "binaryFile", recursiveFileLookup=True
        ).select("path", "length")
        return (
            files_df
            if self.is_expired()
            else files_df.join(self.data_files().listing, "path", "left_anti")
        )

    @property
    def _merges(self) -> "TableSet":
        return TableSet(self.spark, f"{self.path}/{COMPACTED_FOLDER}")

    def _files(self, size_threshold: int, schema_ddl: str | None = None) -> DataFiles:
        if self.is_expired():
            raise MissingTableError(f"the snapshot at {self.path} has expired")
        schema = schema_ddl or StructType.fromJson(self.receipt()["schema"])
        compaction = self._merges.current()
        if not compaction.is_finished():
            return DataFiles(self.spark, schema, {self.path: range(size_threshold)})
        size_ranges = {
            self.path: range(compaction.receipt()["below"], size_threshold),
            f"{compaction.path}/rows": ANY_SIZE,
        }
        return DataFiles(self.spark, schema, size_ranges)

    def _store(self, rows: DataFrame) -> None:
        if not self.is_finished():
            # With no committed data to protect, skip staging, since a rename is a full copy on object storage.
            super()._store(rows)
        elif self._swap_in(rows) == 0:
            # Dynamic overwrite only replaces partitions that receive rows, so an empty write would leave stale data.
            super()._store(rows.limit(0))

    def _swap_in(self, rows: DataFrame) -> int:
        """Replace the partition using dynamic partition overwrite and return the number of rows written."""
        observation = Observation()
        dated_df = rows.observe(observation, F.count("*").alias("rows")).withColumn(
            "snapshot_date", F.lit(self.day)
        )
        writer = dated_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("snapshot_date").parquet(self.path.rpartition("/")[0])
        return observation.get["rows"]


@dataclass(frozen=True)
class SnapshotTable:
    """A table partitioned by ``snapshot_date``, where each partition holds the full dataset as of that date."""

    spark: SparkSession
    path: str

    def snapshot(self, day: date | None = None) -> Snapshot:
        """Return the snapshot for ``day``, by default the latest committed one. Reading it scans only that partition."""
        day = day or self.latest_day()
        if day is None:
            raise MissingTableError(f"no finished snapshot under {self.path}")
        return Snapshot(self.spark, f"{self.path}/snapshot_date={day.isoformat()}", day)

    def days(self) -> list[date]:
        """Return the dates of the committed, unexpired snapshots in ascending order."""
        return sorted(self._newest_first())

    def latest_day(self) -> date | None:
        """Return the date of the latest committed, unexpired snapshot, if any."""
        return next(self._newest_first(), None)

    def read_all(self, schema_ddl: str) -> DataFrame:
        """Read the ``schema_ddl`` columns and ``snapshot_date`` from all committed, unexpired snapshots."""
        dfs_by_day = {
            day: self.snapshot(day).data_files(schema_ddl).rows for day in self.days()
        }
        dated_dfs = [
            df.withColumn("snapshot_date", F.lit(day)) for day, df in dfs_by_day.items()
        ]
        return self._stacked(dated_dfs, f"{schema_ddl}, snapshot_date date")

    def obsolete_files(self) -> DataFrame:
        """Return the ``path`` and ``length`` of the data files made obsolete by expiry or compaction."""
        snapshots = (
            snapshot
            for snapshot in self._stored()
            if snapshot.is_expired() or snapshot.is_finished()
        )
        return self._stacked(
            [snapshot.obsolete_files() for snapshot in snapshots],
            "path string, length bigint",
        )

    def _stacked(self, dfs: list[DataFrame], schema: str) -> DataFrame:
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_small_dataframe(self.spark, [], schema)
        )

    def _stored(self) -> Iterator[Snapshot]:
        days = map(
            date.fromisoformat,
            files.list_partition_values(self.spark, self.path, "snapshot_date"),
        )
        return map(self.snapshot, sorted(days, reverse=True))

    def _newest_first(self) -> Iterator[date]:
        return (snapshot.day for snapshot in self._stored() if snapshot.is_finished())


@dataclass(frozen=True)
class TableSet:
    """A group of tables that are published atomically.

    Each run writes all tables to a new ``edition=N`` directory and commits them with a single manifest. Readers use
    the latest committed edition, so a run that fails at any point leaves the previous edition current.
    """

    spark: SparkSession
    path: str

    def publish(
        self,
        tables: Tables,
        validate: Callable[[Tables], None] | None = None,
        **metadata: Any,
    ) -> None:
        """Write the tables concurrently and commit them, unless ``validate`` raises on the written data."""
        folder = f"{self.path}/edition={max(self._editions(), default=-1) + 1}"
        run_concurrently(
            self.spark,
            lambda name: Table(self.spark, f"{folder}/{name}").write(tables[name]),
            tables,
        )
        if validate:
            validate(self._read(folder, tables))
        files.write_text(
            self.spark,
            f"{folder}/{MANIFEST_FILE}",
            json.dumps({"tables": list(tables), **metadata}),
        )

    def current(self) -> Table:
        """Return the latest committed edition, or an uncommitted placeholder if there is none."""
        editions = (
            Table(self.spark, f"{self.path}/edition={edition}")
            for edition in reversed(self._editions())
        )
        return next(filter(Table.is_finished, editions), Table(self.spark, self.path))

    def read(self) -> dict[str, DataFrame]:
        """Read all tables of the current edition, keyed by name."""
        edition = self.current()
        return self._read(edition.path, edition.receipt()["tables"])

    def _read(self, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: Table(self.spark, f"{folder}/{name}").read() for name in names}

    def _editions(self) -> list[int]:
        return sorted(
            map(int, files.list_partition_values(self.spark, self.path, "edition"))
        )
