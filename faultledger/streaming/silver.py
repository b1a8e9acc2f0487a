"""Streaming cleaning job that appends every valid record to the silver table exactly once.

Each micro-batch is deduplicated, which Spark does map-side before the shuffle, and then anti-joined against the
fingerprints already in the table. The stream therefore needs no state store, and no row leaves the JVM.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from faultledger.functions.periods import month_number
from faultledger.functions.rows import get_columns, row_fingerprint
from faultledger.operators.cleaning import (
    has_valid_duration,
    with_processed_at,
    with_outage_columns,
)
from faultledger.sources import files
from faultledger.sources.lake import Lake
from faultledger.sources.tables import Table
from faultledger.streaming.arrivals import MAX_BATCH_BYTES, MAX_FILE_AGE
from faultledger.streaming.sinks import start

SILVER_STREAM = "silver_interruptions"

# Internal columns stored with each row. Files are sorted by month, so a batch only scans keys for its own months.
_MONTH = "_start_month"
_FINGERPRINT = ["_fingerprint_1", "_fingerprint_2"]


def append_silver(
    lake: Lake, arrivals: DataFrame, vocabulary: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the stream that appends cleaned records, with all their columns, to the table read by ``read_silver``."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch and then move it in file by file, so a replay only has to move the remaining files.
        staging_table = _staging_table(lake, batch_id)
        if not staging_table.is_finished():
            stored_df = (
                _stored(lake) if files.exists(lake.spark, _rows_folder(lake)) else None
            )
            outages_df = with_processed_at(
                with_outage_columns(
                    filter_new_records(batch_df, stored_df), vocabulary
                ),
                "silver",
            )
            staging_table.write(outages_df.sortWithinPartitions(_MONTH))
        for file in staging_table.read().inputFiles():
            files.move(
                lake.spark,
                f"{staging_table.path}/{file.rpartition('/')[2]}",
                _rows_folder(lake),
            )

    return start(
        lake.spark,
        arrivals.writeStream.foreachBatch(append_batch),
        lake.stream_folder(SILVER_STREAM),
        every,
    )


def filter_new_records(batch_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
    """Return the batch's distinct valid records that are not in ``stored_df``, the output of earlier calls."""
    valid_df = batch_df.filter(has_valid_duration())
    month = month_number("start_datetime")
    keyed_df = valid_df.distinct().withColumns(
        {
            _MONTH: month,
            **dict(zip(_FINGERPRINT, row_fingerprint(get_columns(batch_df)))),
        }
    )
    if stored_df is None:
        return keyed_df
    batch_months = [value for (value,) in valid_df.select(month).distinct().collect()]
    return keyed_df.join(
        stored_df.filter(F.col(_MONTH).isin(batch_months)), _FINGERPRINT, "left_anti"
    )


def read_silver(lake: Lake) -> DataFrame:
    """Read the outages appended so far, without the internal columns."""
    return _stored(lake).drop(_MONTH, *_FINGERPRINT)


def read_silver_stream(lake: Lake) -> DataFrame:
    """Read the silver table as a stream. Downstream jobs can disable their own deduplication."""
    reader = lake.spark.readStream.schema(read_silver(lake).schema)
    return reader.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=MAX_FILE_AGE
    ).parquet(_rows_folder(lake))


def _stored(lake: Lake) -> DataFrame:
    return lake.spark.read.schema(
        StructType.fromJson(_staging_table(lake, 0).receipt()["schema"])
    ).parquet(_rows_folder(lake))


def _staging_table(lake: Lake, batch_id: int) -> Table:
    return Table(lake.spark, f"{lake.stream_folder(SILVER_STREAM)}/batches/{batch_id}")


def _rows_folder(lake: Lake) -> str:
    return f"{lake.stream_folder(SILVER_STREAM)}/rows"
