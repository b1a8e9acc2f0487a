"""Shared helpers for reading document tables and materialising intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultledger.sources.scratch import materialise

# Join key for attaching results to their source rows. ``variant`` distinguishes texts that share an id.
ROW_KEY = ["doc_id", "variant"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def drop_null_doc_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return documents.filter(F.col("doc_id").isNotNull())


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null ids and replacing null text with an empty string."""
    return drop_null_doc_ids(documents).select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *extra_cols
    )


def select_utf8_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Like ``select_texts``, but replace invalid UTF-8 with U+FFFD for character-level processing."""
    return select_texts(documents, *extra_cols).withColumn(
        "text", F.make_valid_utf8("text")
    )


def row_variant() -> Column:
    """Return the ``variant`` column of ``ROW_KEY``, a hash of the text."""
    return F.hash(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("variant")


def assign_fold(num_folds: int) -> Column:
    """Assign each document a fold from 0 to ``num_folds - 1``. It depends only on the id, so it is stable across runs."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``doc_id, label`` row per labelled document. Only 0 and 1 are valid, and conflicts resolve to 1."""
    parsed_labels = drop_null_doc_ids(labels).select(
        F.col("doc_id").cast("long"), F.col(column).try_cast("int").alias("label")
    )
    return (
        parsed_labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def materialise_and_free_shuffle(
    df: DataFrame, batch_bytes: int | None = None
) -> DataFrame:
    """Materialise ``df`` and have Spark clean up its shuffle files immediately, since they are never needed again.

    ``batch_bytes`` caps the Arrow batches sent to Python during the call. The JVM and the Python worker each hold
    several copies of a batch.
    """
    conf = df.sparkSession.conf
    overrides = {_SHUFFLE_CLEANUP_CONF: "true"} | (
        {_ARROW_BATCH_BYTES_CONF: str(batch_bytes)} if batch_bytes else {}
    )
    original_values = {name: conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        return materialise(df)
    finally:
        for name, value in original_values.items():
            conf.set(name, value)
