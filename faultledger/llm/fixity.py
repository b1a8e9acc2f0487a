"""Verify replicas of a WARC archive with Merkle trees and locate the byte ranges that differ.

Each replica is hashed once, in place. Each leaf is a record, and each internal node hashes its children in order::

    root > two levels of file groups > file > 4 GB > 16 MB > 64 KB offset ranges > record

A comparison starts at the roots and reads only the children of nodes that differ. A stored tree of a known-good
archive can be compared with a freshly built one in the same way.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultledger.llm.warc import scan_archive
from faultledger.session import run_concurrently
from faultledger.sources import files
from faultledger.sources.scratch import materialise, new_scratch_folder
from faultledger.sources.tables import Table

# Address length per level, from the root down. A leaf's address is 32 hex digits of its file name's hash plus 12 for
# its offset, and an internal node's address is the common prefix of its leaves. An internal node therefore has at most
# 256 children, or the records in a 64 KB range.
ADDRESS_DIGITS = (0, 2, 4, 32, 36, 38, 40, 44)
LEAF_LEVEL = len(ADDRESS_DIGITS) - 1

# Up to this many differing parents are pushed down as an IN filter, so the child scan can skip the rest of the level.
_NAMED_PARENTS = 256


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree stored as one table per level, each sorted by ``parent``."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, spark: SparkSession, archive: str, folder: str) -> "MerkleTree":
        """Hash every byte of an archive and write the tree to a new folder. The root is written last."""
        if files.exists(spark, folder):
            raise FileExistsError(f"{folder} is not a new folder")
        tree = cls(spark, folder)
        nodes = scan_archive(spark, archive).withColumn(
            "address",
            F.concat(
                F.left(F.sha2("file", 256), F.lit(32)), F.lpad(F.hex("offset"), 12, "0")
            ),
        )
        child_digests = F.array_join(
            F.sort_array(F.collect_list(F.concat("address", F.hex("digest")))), ""
        )
        for level in range(LEAF_LEVEL, -1, -1):
            parent = F.left("address", F.lit(ADDRESS_DIGITS[max(0, level - 1)]))
            tree.level(level).write(
                nodes.withColumn("parent", parent).sortWithinPartitions("parent")
            )
            siblings = (
                tree.level(level).read().groupBy(F.col("parent").alias("address"))
            )
            nodes = siblings.agg(F.unhex(F.sha2(child_digests, 256)).alias("digest"))
        return tree

    def level(self, level: int) -> Table:
        """Return the ``address, parent, digest`` table of the nodes at depth ``level``, where the root is 0."""
        return Table(self.spark, f"{self.folder}/level-{level}")

    def root(self) -> str | None:
        """Return the hex digest of the whole archive, including file names, or None if it contains no bytes."""
        return next(
            (node.digest.hex() for node in self.level(0).read().collect()), None
        )


def audit_replica(spark: SparkSession, original: str, replica: str) -> DataFrame:
    """Build Merkle trees for two archive folders in scratch space and compare them with ``diff_merkle_trees``."""

    def build_tree(archive: str) -> MerkleTree:
        return MerkleTree.build(spark, archive, new_scratch_folder(spark, "tree"))

    return diff_merkle_trees(*run_concurrently(spark, build_tree, [original, replica]))


def diff_merkle_trees(original: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return one row per byte range where the replica differs, or no rows if the roots match or both archives are empty.

    The columns are ``file, offset, problem, url, length, replica_length, sha256, replica_sha256``. ``problem`` is:

    - ``altered``: the replica has a different valid record at this offset;
    - ``unreadable``: the replica's bytes at this offset are not a valid record;
    - ``missing``: no replica range starts at this offset, for example because a file is absent, truncated or shifted;
    - ``unexpected``: the replica has a record at an offset where no range of the original starts.
    """
    trees = original, replica
    mismatches = _diff_nodes(*(tree.level(0).read() for tree in trees))
    for level in range(1, LEAF_LEVEL + 1):
        parents = materialise(mismatches.select(F.col("address").alias("parent")))
        if not (
            parent_addresses := [row.parent for row in parents.take(_NAMED_PARENTS + 1)]
        ):
            return _classify_mismatches(
                _diff_nodes(*(tree.level(LEAF_LEVEL).read().limit(0) for tree in trees))
            )
        mismatches = _diff_nodes(
            *(
                _select_children(tree.level(level).read(), parents, parent_addresses)
                for tree in trees
            )
        )
    return _classify_mismatches(mismatches)


def _select_children(
    nodes: DataFrame, parents: DataFrame, parent_addresses: list[str]
) -> DataFrame:
    if len(parent_addresses) <= _NAMED_PARENTS:
        return nodes.filter(F.col("parent").isin(parent_addresses))
    return nodes.join(parents, "parent", "left_semi")


def _diff_nodes(original_nodes: DataFrame, replica_nodes: DataFrame) -> DataFrame:
    joined = original_nodes.alias("ours").join(
        replica_nodes.alias("theirs"), "address", "full"
    )
    side_structs = (
        F.struct(*(f"{side}.{name}" for name in original_nodes.columns)).alias(side)
        for side in ("ours", "theirs")
    )
    return joined.filter(
        ~F.col("ours.digest").eqNullSafe(F.col("theirs.digest"))
    ).select("address", *side_structs)


def _classify_mismatches(leaves: DataFrame) -> DataFrame:
    problem = (
        F.when(F.col("theirs.digest").isNull(), "missing")
        .when(~F.col("theirs.is_record"), "unreadable")
        .when(F.col("ours.digest").isNull(), "unexpected")
        .otherwise("altered")
    )
    return leaves.select(
        F.coalesce("ours.file", "theirs.file").alias("file"),
        F.coalesce("ours.offset", "theirs.offset").alias("offset"),
        problem.alias("problem"),
        F.coalesce("ours.url", "theirs.url").alias("url"),
        F.col("ours.length").alias("length"),
        F.col("theirs.length").alias("replica_length"),
        F.lower(F.hex("ours.digest")).alias("sha256"),
        F.lower(F.hex("theirs.digest")).alias("replica_sha256"),
    )
