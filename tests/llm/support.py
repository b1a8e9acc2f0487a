"""Helpers for building small test corpora. All text in these tests is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultledger.sources.datasets import create_small_dataframe

Row = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ne su ta ri po ve du an el or un é ß ño".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "x",
    "  Two  spaces, a\ttab\nand a line end.\n",
    "no break  em 　wide \u0085next",
    "▁ literal ▁▁ marks and <s> <unk> <0x41> <|endoftext|>",
    "null \x00 byte, 漢字かな, 🙂\U0001f3f3️, İß and é",
    "it's they'll 1,234.56 don't!? a.b\n\nc  \n d ",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "variant",
    "row",
    "score",
    "spans",
    "kept",
    "label",
    "node",
    "count",
    "start",
    "seed",
    "a.b",
)


def prose(random: Random, words: int) -> str:
    return " ".join(
        "".join(random.choices(SYLLABLES, k=random.randint(2, 4))) for _ in range(words)
    )


def make_corpus(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``rows``, adding an all-null column and columns with conflicting names."""
    df = create_small_dataframe(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        "doc_id long, text string",
    )
    extra_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.char_length("text").cast("long"),
    }
    return df.withColumns(
        extra_columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("other"))
    ).repartition(num_partitions)


def make_edge_case_rows(first_id: int) -> list[Row]:
    """The odd texts, one of them in a repeated row, and a row without an id."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [*rows, rows[5], (None, "a row without an id")]


def normalise_rows(rows: Iterable[Row]) -> list[tuple[int, str]]:
    """Drop rows with a null id and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
