"""Read published files and conform them to the data types that the operators expect."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from faultledger.functions.periods import floor_divide
from faultledger.functions.rows import quoted_col
from faultledger.sources.schemas import TIME_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when a dataset is missing required columns."""


def read_dataset(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet file or directory with its own schema, validate the required columns and ``conform`` it."""
    return conform(require_columns(spark.read.parquet(path), required))


def dataset_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file is added, removed, moved or rewritten. Reads only metadata."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    file_hash = F.xxhash64("path", "length", "modificationTime")
    return "{} files, {}".format(
        *files_df.agg(F.count("*"), F.hex(F.bit_xor(file_hash))).first()
    )


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing the missing columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df


def conform(df: DataFrame) -> DataFrame:
    """Convert NaN to null, and timezone-naive or nanosecond timestamps to UTC. Supports streaming DataFrames.

    Publishers write NaN for missing values, and a single NaN would propagate through every sum.
    """
    conversions = {
        field.name: expr
        for field in df.schema
        if (expr := _conform_field(field)) is not None
    }
    return df.withColumns(conversions) if conversions else df


def _conform_field(field: StructField) -> Column | None:
    match field.dataType:
        case DoubleType() | FloatType():
            return F.nanvl(
                quoted_col(field.name), F.lit(None).cast(field.dataType.simpleString())
            )
        case TimestampNTZType():
            # A direct cast would interpret the value in the session time zone.
            since_epoch = quoted_col(field.name) - F.expr(
                "timestamp_ntz'1970-01-01 00:00:00'"
            )
            return F.timestamp_seconds(since_epoch.cast("decimal(20,6)"))
        case LongType() if field.name in TIME_COLUMNS:
            return F.timestamp_micros(floor_divide(quoted_col(field.name), 1000))
    return None


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few driver-side rows, such as job outcomes."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
