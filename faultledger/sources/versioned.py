"""Atomic, versioned upserts on plain Parquet."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultledger.functions.rows import get_columns
from faultledger.sources import files
from faultledger.sources.tables import MissingTableError, Table

DELETED_COLUMN = "_deleted"

# Every 8th update compacts the last 8 into one, every 64th the last 64, and so on. Reads then open few
# directories, and write amplification stays logarithmic.
FOLD_EVERY = 8


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table. Each update adds a ``version=N`` directory whose manifest lists the active versions.

    An update never modifies the files it reads, so an interrupted job leaves the previous version current.
    ``keys`` must be non-null and uniquely identify a row; without them ``merge`` only appends. Assumes a
    single writer at a time.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    _own_versions: set[int] = field(default_factory=set, compare=False, repr=False)

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        versions = sorted(
            map(int, files.list_partition_values(self.spark, self.path, "version")),
            reverse=True,
        )
        return next(
            (version for version in versions if self._version(version).is_finished()),
            None,
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest_version() is not None

    def receipt(self) -> dict[str, Any]:
        """Return the latest committed manifest, or one with empty ``parts`` if there is none."""
        latest = self.latest_version()
        return {"parts": []} if latest is None else self._version(latest).receipt()

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current state of the table.

        ``prefilter`` is applied to each version before they are merged, to avoid shuffling unneeded rows.
        If it accepts a row, it must also accept every later version of that row.
        """
        version_dfs = [
            self._version(version).read() for version in self.receipt()["parts"]
        ]
        if not version_dfs:
            raise MissingTableError(f"no finished version under {self.path}")
        df, *delta_dfs = map(prefilter, version_dfs) if prefilter else version_dfs
        if delta_dfs:
            changes_df = self._newest(delta_dfs)
            unchanged_df = (
                df.join(changes_df, list(self.keys), "left_anti") if self.keys else df
            )
            df = unchanged_df.unionByName(_drop_tombstones(changes_df))
        return df.select(get_columns(version_dfs[0]))

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        version = max(self.receipt()["parts"], default=-1) + 1
        self._write([version], rows, metadata)

    def merge(self, changes_df: DataFrame, **metadata: Any) -> None:
        """Upsert rows by key, and delete those whose optional ``_deleted`` column is true."""
        parts = self.receipt()["parts"]
        version = max(parts, default=-1) + 1
        retained = [
            part for part in parts if part <= version - _compaction_span(version + 1)
        ]
        compacted_df = self._newest(
            [
                *(self._version(part).read() for part in parts[len(retained) :]),
                changes_df,
            ]
        )
        self._write(
            [*retained, version],
            compacted_df if retained else _drop_tombstones(compacted_df),
            metadata,
        )

    def retire_own_versions(self) -> None:
        """Delete superseded versions written by this instance. Versions from earlier runs are kept."""
        for version in self._own_versions - set(self.receipt()["parts"]):
            fs, version_path = files.locate(self.spark, self._version(version).path)
            fs.delete(version_path, True)
            self._own_versions.remove(version)

    def _write(
        self, parts: list[int], rows: DataFrame, metadata: dict[str, Any]
    ) -> None:
        self._version(parts[-1]).write(rows, parts=parts, **metadata)
        self._own_versions.add(parts[-1])

    def _version(self, version: int) -> Table:
        return Table(self.spark, f"{self.path}/version={version}")

    def _newest(self, steps: Sequence[DataFrame]) -> DataFrame:
        """Return the latest record for each key across ``steps``, including tombstones."""
        flagged_dfs = (
            (
                df
                if DELETED_COLUMN in df.columns
                else df.withColumn(DELETED_COLUMN, F.lit(False))
            )
            for df in steps
        )
        union_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("_step", F.lit(i)) for i, df in enumerate(flagged_dfs)),
        )
        if self.keys and len(steps) > 1:
            last_step = F.max("_step").over(Window.partitionBy(*self.keys))
            union_df = union_df.withColumn(
                "_is_last", F.col("_step") == last_step
            ).filter("_is_last")
        return union_df.drop("_step", "_is_last")


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)


def _compaction_span(update_count: int) -> int:
    """Return the largest power of ``FOLD_EVERY`` that divides ``update_count``."""
    return (
        1
        if update_count % FOLD_EVERY
        else FOLD_EVERY * _compaction_span(update_count // FOLD_EVERY)
    )
