"""Audit the fixity of WARC replicas using Merkle trees.

A file's records are the leaves. A level-0 node hashes the records that start in one offset range,
each higher node hashes a fixed number of adjacent ranges, and the root hashes the file's top-level
nodes. Ranges are defined by offset, so two replicas have the same tree shape even if one has lost
data. An audit compares the roots and descends only into the branches that differ.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from casewright.frames import union_by_name
from casewright.llm.warc import scan_archives
from casewright.session import run_concurrently
from casewright.sources.folders import ScratchDir, escape_glob
from casewright.sources.releases import ReleaseManager


class TreeShape(NamedTuple):
    """Tree dimensions. By default, level-0 nodes cover 64 KiB and top-level nodes 256 MiB."""

    range_bytes: int = 1 << 16
    fanout: int = 64
    levels: int = 3


class MerkleTree(NamedTuple):
    """The Merkle trees of all files in a replica.

    Attributes:
        records: The segments of every file, each with the ``parent`` range in which it starts.
        nodes: ``file``, ``level``, ``node``, ``parent`` and ``digest``. Roots are at level
            ``shape.levels``.
    """

    shape: TreeShape
    records: DataFrame
    nodes: DataFrame

    def level(self, level: int) -> DataFrame:
        return self.nodes.filter(col("level") == level)


def _ordered_digest(order_column: str) -> Column:
    children = sort_array(collect_list(struct(order_column, "digest")))
    return unhex(sha2(to_json(children), 256))


def build_tree(segments: DataFrame, shape: TreeShape = TreeShape()) -> MerkleTree:
    """Build a Merkle tree per file from ``scan_archives`` output, regardless of row order."""
    scratch = ScratchDir(segments.sparkSession)
    columns = ("file", "offset", "length", "url", "readable", "digest")
    records_df = scratch.hold(
        segments.selectExpr(*columns, f"offset DIV {shape.range_bytes} parent")
    )
    children_df = records_df.withColumnRenamed("offset", "node")
    level_dfs = []
    for level in range(shape.levels + 1):
        parent_sql = f"node DIV {shape.fanout}" if level < shape.levels - 1 else "0L"
        nodes_df = children_df.groupBy("file", "parent").agg(
            _ordered_digest("node").alias("digest")
        )
        nodes_df = nodes_df.selectExpr(
            "file", f"{level} AS level", "parent AS node", "digest"
        )
        children_df = scratch.hold(nodes_df.withColumn("parent", expr(parent_sql)))
        level_dfs.append(children_df)
    return MerkleTree(shape, records_df, union_by_name(level_dfs))


def save_tree(tree: MerkleTree, folder: str) -> None:
    """Publish a tree as the folder's latest release. An interrupted run changes nothing."""
    with ReleaseManager(tree.nodes.sparkSession, folder).publish(
        shape=tree.shape._asdict()
    ) as release:
        release.write_table("records", tree.records)
        release.write_table("nodes", tree.nodes)


def load_tree(spark: SparkSession, folder: str) -> MerkleTree:
    """Load the latest tree saved in a folder, raising an error if there is none."""
    release = ReleaseManager(spark, folder).require_current()
    tables = (
        spark.read.parquet(escape_glob(release.part(name)))
        for name in ("records", "nodes")
    )
    return MerkleTree(TreeShape(**release.notes["shape"]), *tables)


def _children(
    trusted_df: DataFrame, replica_df: DataFrame, parents_df: DataFrame | None
) -> DataFrame:
    """Union both inputs, tagged by ``is_trusted``, keeping children of ``parents_df`` if given."""
    union_df = trusted_df.withColumn("is_trusted", lit(True)).unionByName(
        replica_df.withColumn("is_trusted", lit(False))
    )
    if parents_df is None:
        return union_df
    return union_df.join(
        parents_df.selectExpr("file", "node AS parent"), ["file", "parent"], "semi"
    )


def find_differing_ranges(trusted: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Compare top-down and return the ``file`` and ``node`` of each level-0 range that differs."""
    if trusted.shape != replica.shape:
        raise ValueError("trees of different shapes cannot be compared")
    mismatched_df = None
    scratch = ScratchDir(trusted.nodes.sparkSession)
    for level in reversed(range(trusted.shape.levels + 1)):
        candidates_df = _children(
            trusted.level(level), replica.level(level), mismatched_df
        )
        digests_match = expr("count(*) = 2 AND min(digest) = max(digest)").alias(
            "agrees"
        )
        compared_df = candidates_df.groupBy("file", "node").agg(digests_match)
        mismatched_df = scratch.hold(compared_df.filter("NOT agrees").drop("agrees"))
    return mismatched_df


def compare_trees(trusted: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return one row per offset where the replicas differ, or none if equal or both empty.

    The columns are ``file``, ``offset``, ``length``, ``url`` (taken from the trusted record, if
    any), ``finding``, ``expected_sha256`` and ``actual_sha256``. A finding is one of:

    * ``unreadable``: the replica's bytes at this offset are not a valid record.
    * ``altered``: the replica has a valid record that differs from the trusted one.
    * ``missing``: no replica record starts at this offset, e.g. after truncation or file loss.
    * ``unexpected``: the replica has a record where the trusted copy has none.

    Indexes reference records by offset, so a shifted record is both missing and unexpected.
    """
    records_df = _children(
        trusted.records, replica.records, find_differing_ranges(trusted, replica)
    )
    record = struct("digest", "length", "url", "readable")
    paired_df = records_df.groupBy("file", "offset").agg(
        F.max(when(col("is_trusted"), record)).alias("expected"),
        F.max(when(~col("is_trusted"), record)).alias("actual"),
    )
    return paired_df.filter("NOT expected.digest <=> actual.digest").selectExpr(
        "file",
        "offset",
        "coalesce(expected.length, actual.length) AS length",
        "coalesce(expected.url, actual.url) AS url",
        """CASE WHEN actual IS NULL THEN 'missing' WHEN NOT actual.readable THEN 'unreadable'
                WHEN expected IS NULL THEN 'unexpected' ELSE 'altered' END AS finding""",
        "lower(hex(expected.digest)) AS expected_sha256",
        "lower(hex(actual.digest)) AS actual_sha256",
    )


def audit_replica(
    spark: SparkSession,
    trusted_folder: str,
    replica_folder: str,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Scan two folders of WARC files once each and return the findings of ``compare_trees``.

    A missing folder raises ``FileNotFoundError``; an empty folder is treated as having no records.
    """
    scans = [
        scan_archives(spark, folder) for folder in (trusted_folder, replica_folder)
    ]
    return compare_trees(
        *run_concurrently(spark, *(partial(build_tree, scan, shape) for scan in scans))
    )


def record_fixity(
    spark: SparkSession,
    trusted_folder: str,
    tree_folder: str,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Save the trees of trusted WARC files for later audits and return each file's root digest."""
    tree = build_tree(scan_archives(spark, trusted_folder), shape)
    save_tree(tree, tree_folder)
    return tree.level(shape.levels).selectExpr(
        "file", "lower(hex(digest)) AS root_sha256"
    )


def audit_against_record(
    spark: SparkSession, tree_folder: str, replica_folder: str
) -> DataFrame:
    """Compare a folder of WARC files with its saved trees, without needing a second replica."""
    trusted = load_tree(spark, tree_folder)
    return compare_trees(
        trusted, build_tree(scan_archives(spark, replica_folder), trusted.shape)
    )
