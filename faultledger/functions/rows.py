"""Column-name and row-hashing helpers that work with any source schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_columns(df: DataFrame, without: Iterable[str] = ()) -> list[Column]:
    """Return all columns in schema order, except those in ``without``."""
    excluded = set(without)
    return [quoted_col(name) for name in df.columns if name not in excluded]


def unique_column_name(df: DataFrame, name: str, prefix: str = "_") -> str:
    """Prepend ``prefix`` to ``name`` until it no longer matches an existing column (case-insensitive)."""
    return (
        unique_column_name(df, prefix + name, prefix)
        if name.lower() in map(str.lower, df.columns)
        else name
    )


def rename_conflicting_column(df: DataFrame, name: str) -> DataFrame:
    """Rename a source column to ``source_<name>`` so that it does not collide with an output column."""
    return df.withColumnRenamed(name, unique_column_name(df, name, "source_"))


def row_hash(columns: Iterable[Column], seed: int) -> Column:
    """Return a seeded 64-bit hash of the row, deterministic across runs and task retries.

    Spark's hash skips nulls, so a null flag per column distinguishes ``(null, 'a')`` from ``('a', null)``.
    """
    return F.xxhash64(
        F.lit(seed), *(part for column in columns for part in (column.isNull(), column))
    )


def row_fingerprint(columns: Sequence[Column]) -> list[Column]:
    """Return two independent hashes that identify a row when keeping the full row would be too expensive.

    Across a trillion distinct rows, the probability of any 128-bit collision is about 1 in 10**15.
    """
    return [row_hash(columns, seed) for seed in (1, 2)]
