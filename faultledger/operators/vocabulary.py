"""Map company-specific cause spellings to standard categories, and maintain that mapping.

A *vocabulary* is a lookup table from ``alias`` (a spelling normalised with ``fold``) to ``category``. Joins on it
have no hint: Spark uses a broadcast join below the broadcast threshold and a shuffle join above it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultledger.functions.measures import total
from faultledger.functions.rows import row_hash
from faultledger.functions.text import fold

UNKNOWN_CAUSE = "Unknown"


def with_mapped_category(
    df: DataFrame, vocabulary: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the category mapped to the normalised ``cause``, or null if it is unmapped.

    Duplicate vocabulary entries never fan out rows, and an alias mapped to multiple categories raises an error.
    """
    conflict_error = F.raise_error(
        F.concat(F.lit("alias listed under several categories: "), F.col("alias"))
    )
    category = F.when(F.min("category") != F.max("category"), conflict_error).otherwise(
        F.min("category")
    )
    # Joining on the grouping column itself would reuse this shuffle and stop Spark from splitting skewed partitions.
    lookup_df = (
        vocabulary.groupBy("alias")
        .agg(F.min("alias").alias("_alias"), category.alias("_listed"))
        .drop("alias")
    )
    joined_df = df.join(lookup_df, fold("cause") == F.col("_alias"), "left")
    return joined_df.withColumn(output_column, F.col("_listed")).drop(
        "_alias", "_listed"
    )


def categorise(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add or replace ``cause_normalised``. Null and unmapped causes default to ``Unknown``."""
    mapped_df = with_mapped_category(df, vocabulary, "cause_normalised")
    return mapped_df.withColumn(
        "cause_normalised", F.coalesce("cause_normalised", F.lit(UNKNOWN_CAUSE))
    )


def vocabulary_checksum() -> Column:
    """Return an aggregate expression for an order-independent string checksum of the vocabulary entries."""
    entry_hash = row_hash([F.col("alias"), F.col("category")], seed=0)
    return total(entry_hash.cast("decimal(20,0)")).cast("string")


def merge_alias_edits(vocabulary: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert manual edits into the vocabulary, keeping one row per alias. The merge is idempotent.

    The latest edit per normalised alias applies. Edits with a null timestamp count as oldest, and ties take the
    first category alphabetically. If the selected edit has a null category, the alias is deleted.
    """
    precedence = F.struct(
        F.col("edited_at").isNull(),
        -F.unix_micros("edited_at"),
        F.col("category").isNull(),
        F.col("category"),
    )
    latest_edits = (
        edits.filter(F.col("alias").isNotNull())
        .groupBy(fold("alias").alias("alias"))
        .agg(F.min(precedence)["category"].alias("category"))
    )
    unedited_entries = vocabulary.select("alias", "category").join(
        latest_edits, "alias", "left_anti"
    )
    return unedited_entries.unionByName(
        latest_edits.filter(F.col("category").isNotNull())
    )


def recategorise(outages: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Recompute each outage's category, keeping the old value as ``previous_category``."""
    return categorise(
        outages.withColumn("previous_category", F.col("cause_normalised")), vocabulary
    )


def category_transitions(recategorised_df: DataFrame) -> DataFrame:
    """Return the outage count and total SAIDI per (old, new) category pair, including unchanged pairs."""
    return recategorised_df.groupBy(
        F.col("previous_category").alias("old_category"),
        F.col("cause_normalised").alias("new_category"),
    ).agg(F.count("*").alias("row_count"), total("saidi_value").alias("total_saidi"))


def unmapped_causes(
    records: DataFrame, vocabulary: DataFrame, max_edit_distance: int = 3
) -> DataFrame:
    """Return unmapped spellings with their row and company counts and the nearest alias within ``max_edit_distance``.

    Each distinct spelling is compared once, and only with aliases whose length differs by at most
    ``max_edit_distance``, since no other alias can match.
    """
    unmapped_spellings = (
        records.groupBy(fold("cause").alias("spelling"))
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("edb").alias("companies")
        )
        .filter(F.col("spelling") != "")
        .join(vocabulary, F.col("spelling") == F.col("alias"), "left_anti")
    )
    alias_length = F.length("alias")
    aliases_by_length = vocabulary.withColumn(
        "length",
        F.explode(
            F.sequence(
                alias_length - max_edit_distance, alias_length + max_edit_distance
            )
        ),
    )
    # levenshtein exits early and returns -1 when the distance exceeds the threshold.
    distance = F.levenshtein("spelling", "alias", max_edit_distance)
    is_fuzzy_match = (F.length("spelling") == F.col("length")) & (distance >= 0)
    return (
        unmapped_spellings.join(aliases_by_length, is_fuzzy_match, "left")
        .groupBy("spelling", "row_count", "companies")
        .agg(
            F.min(F.struct(distance.alias("distance"), "alias", "category")).alias(
                "nearest"
            )
        )
        .select(
            "spelling",
            "row_count",
            "companies",
            F.col("nearest.alias").alias("nearest_alias"),
            F.col("nearest.distance").alias("edit_distance"),
            F.col("nearest.category").alias("suggested_category"),
        )
    )
