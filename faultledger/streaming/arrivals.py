"""Streaming ingestion and deduplication of incoming Parquet files."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from faultledger.functions.rows import get_columns, row_fingerprint
from faultledger.sources import files
from faultledger.sources.datasets import conform
from faultledger.sources.schemas import DERIVED_COLUMNS, INTERRUPTIONS_SCHEMA

MAX_BATCH_BYTES = 64 * 2**30

# By default Spark ignores files whose modification time is more than a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str = INTERRUPTIONS_SCHEMA,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a directory or a single file in micro-batches of up to roughly ``max_batch_bytes``."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    return conform(reader.parquet(path))


def deduplicate_stream(
    stream_df: DataFrame, *columns: str, deduplicate: bool = True
) -> DataFrame:
    """Drop duplicate rows, however late they arrive, and select only ``columns`` if given.

    The state store holds a 16-byte fingerprint per row, so filter first. For an already deduplicated stream,
    such as silver, set ``deduplicate`` to False to make this step stateless.
    """
    output_columns = columns or ["*"]
    if not deduplicate:
        return stream_df.select(*output_columns)
    key_columns = ["_fingerprint_1", "_fingerprint_2"]
    hashes = row_fingerprint(get_columns(stream_df, without=DERIVED_COLUMNS))
    keyed_df = stream_df.select(
        *output_columns,
        *(col.alias(name) for col, name in zip(hashes, key_columns, strict=True)),
    )

    # Spark's streaming deduplication shuffles every row, so a heavily duplicated record would skew one task.
    # Deduplicate within each Arrow batch before the shuffle.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("place", "min")])
            yield batch.take(first_indices["place_min"].combine_chunks())

    return (
        keyed_df.mapInArrow(deduplicate_batches, keyed_df.schema)
        .dropDuplicates(key_columns)
        .drop(*key_columns)
    )
