"""Queries that run each operator with its production settings on the full tables in a data directory.

The directory contains ``<name>.parquet`` for ``documents``, ``labels``, ``benchmark`` and ``embeddings``. Tokenizer
files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultledger.llm.corpus import assign_fold
from faultledger.llm.decontamination import find_contamination
from faultledger.llm.hamming_search import find_nearest_codes, sign_code
from faultledger.llm.likelihood import score_documents
from faultledger.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from faultledger.llm.piece_lattice import Vocabulary
from faultledger.llm.piece_sampling import sample_pieces
from faultledger.llm.quality import score_quality
from faultledger.llm.repeated_passages import remove_repeats
from faultledger.llm.token_files import read_tokens, write_tokens
from faultledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from faultledger.sources.scratch import new_scratch_folder

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_piece_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the SentencePiece vocabulary used for scoring and encoding."""
    return Vocabulary.parse(_read_tokenizer_file(tokenizer_dir, PIECE_MODEL_FILE))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the 20% holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200 bytes or more, and return each document's removed byte count and remaining-bytes hash."""
    return remove_repeats(read_table(spark, data_dir, "documents"), window=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest of all embeddings for every 20th embedding, by Hamming distance between sign bits."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return find_nearest_codes(codes.filter(F.col("id") % 20 == 0), codes, k)


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to range-coded token files, then read back each document's location and checksum."""
    output_dir = output or new_scratch_folder(spark, "tokens")
    tokenizer_json = _read_tokenizer_file(tokenizer_dir, BYTE_TOKENIZER_FILE)
    write_tokens(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_json.decode(),
        end_id=0,
    )
    return read_tokens(spark, output_dir, with_ids=False)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A third of the labels is held out for testing."""
    is_holdout = assign_fold(3) == 1
    train_labels = read_table(spark, data_dir, "labels").filter(~is_holdout)
    return _add_holdout_flag(
        score_quality(read_table(spark, data_dir, "documents"), train_labels),
        is_holdout,
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by two-word shingles, and flag the document to keep in each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2, percent=80),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. A fifth of the labels is held out for testing."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return _add_holdout_flag(scores, _is_toxicity_holdout())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents contaminated with a benchmark passage, returning one row per document and benchmark item."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's subword lattice likelihood and word-level baseline. A seventh is held out of training."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = assign_fold(7) == 2
    return _add_holdout_flag(
        score_documents(
            documents,
            documents.filter(~is_holdout),
            load_piece_vocabulary(tokenizer_dir),
        ),
        is_holdout,
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample one sequence of piece ids per document, and report whether it decodes to the original text."""
    return sample_pieces(
        read_table(spark, data_dir, "documents"), load_piece_vocabulary(tokenizer_dir)
    )


def _is_toxicity_holdout() -> Column:
    return assign_fold(5) == 0


def _add_holdout_flag(scores: DataFrame, is_holdout: Column) -> DataFrame:
    return scores.select("doc_id", is_holdout.alias("held_out"), *scores.columns[1:])


def _read_tokenizer_file(tokenizer_dir: str | None, filename: str) -> bytes:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("pass tokenizer_dir or set TOKENIZER_DIR")
    return Path(directory, filename).read_bytes()
