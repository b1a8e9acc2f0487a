"""Build training sequences from raw documents: filter, deduplicate, decontaminate and encode.

Every stage takes the session, the previous stage's output and the data directory. All but the last preserve the input
schema. Null text is treated as empty, rows without a ``doc_id`` are dropped, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from faultledger.llm.decontamination import drop_contaminated
from faultledger.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from faultledger.llm.piece_sampling import sample_pieces
from faultledger.llm.queries import (
    load_piece_vocabulary,
    read_table,
    train_toxicity_model,
)
from faultledger.llm.repeated_passages import strip_repeats
from faultledger.llm.toxicity import drop_toxic
from faultledger.session import build_session
from faultledger.sources.scratch import new_scratch_folder, scratch_scope


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster of near-duplicates (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of 200 bytes or more, and drop documents that end up empty."""
    return strip_repeats(docs, window=200)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a subword segmentation of each document and check that it decodes to the original text."""
    return sample_pieces(docs, load_piece_vocabulary())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("piece_encoding", as_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to Parquet for the next stage to read, and its scratch tables are then deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = new_scratch_folder(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training sequences."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the piece ids")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
