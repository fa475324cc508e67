"""Near-duplicate detection using SimHash fingerprints and vantage-point trees.

Fingerprints are deduplicated before comparison, so a group of identical documents costs no more
than a single document. The top levels of each tree are built from a small sample and partition
the points into shards of bounded size; the subtrees are built within tasks.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from casewright.llm import vantage_tree
from casewright.llm.arrays import to_utf8_bytes
from casewright.llm.batches import map_texts, broadcast_model
from casewright.llm.columns import build_row_key, temp_column_name
from casewright.llm.components import connected_components
from casewright.operators.joins import salted_join
from casewright.operators.sizing import repartition_for_parallelism
from casewright.sources.folders import ScratchDir

_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 16
_BATCHES_PER_ROUTING_GROUP = 100
_SAMPLES_PER_SHARD = 64
_MAX_SAMPLE_FRACTION = 0.25

Pairs = Iterable[tuple[np.ndarray, np.ndarray]]


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    length = min(shingle_words, len(words))
    n_shingles = len(words) - length + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_CHUNK):
        shingles = zip(
            *(words[start + k : start + k + _SHINGLES_PER_CHUNK] for k in range(length))
        )
        hashes = b"".join(
            [xxhash.xxh64_digest(b" ".join(shingle), _SEED) for shingle in shingles]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed
    with XXH64. A bit is set if it is set in more than half of the hashes. A text with fewer words
    is treated as a single shingle. Null and blank texts have a fingerprint of zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _simhash(text, shingle_words) for text in to_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(digests, ">i8").astype(np.int64))

    return map_texts(compute_fingerprints, pa.int64(), text)


def _build_spanning_forest(pairs: Pairs, points: np.ndarray) -> Pairs:
    """Reduce ``pairs`` to a spanning forest with the same connected components (union-find)."""
    points = np.sort(points)
    parent = np.arange(len(points))
    for a, b in pairs:
        a = np.searchsorted(points, a)
        b = np.searchsorted(points, b)
        while len(a):
            a = _find_roots(parent, a)
            b = _find_roots(parent, b)
            a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
            np.minimum.at(parent, a, b)
    non_roots = np.flatnonzero(parent != np.arange(len(points)))
    yield points[non_roots], points[_find_roots(parent, non_roots)]


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root of each node, applying path halving to ``parent`` in place."""
    while not np.array_equal(parent[nodes], nodes):
        parent[nodes] = parent[parent[nodes]]
        nodes = parent[nodes]
    return nodes


def _search_shards(
    points: DataFrame,
    max_distance: int,
    shard_size: int,
    reduce_pairs: Callable[[Pairs, np.ndarray], Pairs],
) -> DataFrame:
    """Find close pairs ``a``, ``b`` of distinct fingerprints, applying ``reduce_pairs`` per shard."""
    spark = points.sparkSession
    n_points = points.count()
    n_shards = max(spark.sparkContext.defaultParallelism, n_points // shard_size)
    fraction = min(
        _MAX_SAMPLE_FRACTION, _SAMPLES_PER_SHARD * n_shards / max(n_points, 1)
    )
    sample = (
        points.sample(fraction, seed=0)
        .toArrow()["fingerprint"]
        .to_numpy()
        .view(np.uint64)
    )
    metrics = [vantage_tree.get_tree_metrics(tree, max_distance) for tree in range(2)]
    shard_plans = broadcast_model(
        spark,
        [
            vantage_tree.plan_shards(sample, tree_metrics, n_shards)
            for tree_metrics in metrics
        ],
    )
    to_long_lists = partial(pa.array, type=pa.list_(pa.int64()))

    def route_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            batch["fingerprint"].to_numpy().view(np.uint64)
            for batch in batches
            if batch
        )
        while chunks := list(islice(columns, _BATCHES_PER_ROUTING_GROUP)):
            for tree, plan in enumerate(shard_plans.value):
                shards, primaries, replicas = zip(
                    *vantage_tree.route_to_shards(plan, np.concatenate(chunks))
                )
                yield pa.record_batch(
                    {
                        "tree": [tree] * len(shards),
                        "shard": shards,
                        "residents": to_long_lists(
                            [part.view(np.int64) for part in primaries]
                        ),
                        "guests": to_long_lists(
                            [part.view(np.int64) for part in replicas]
                        ),
                    }
                )

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches)
        primaries, replicas = (
            shard[name].combine_chunks().flatten().to_numpy().view(np.uint64)
            for name in ("residents", "guests")
        )
        pairs = vantage_tree.find_shard_pairs(
            primaries, replicas, shard["tree"][0].as_py(), max_distance
        )
        for a, b in reduce_pairs(pairs, np.append(primaries, replicas)):
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = points.mapInArrow(
        route_points, "tree long, shard long, residents array<long>, guests array<long>"
    )
    # Shards are small but CPU-heavy, so repartition explicitly to stop Spark from coalescing them.
    shards = routed.repartition(len(metrics) * n_shards, "tree", "shard")
    return shards.groupBy("tree", "shard").applyInArrow(find_pairs, "a long, b long")


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = 250_000
) -> DataFrame:
    """Return all pairs ``a < b`` of non-null ``fingerprint`` values within the Hamming distance."""
    points = fingerprints.select("fingerprint").dropna().distinct()
    points = ScratchDir(fingerprints.sparkSession).hold(points)
    pairs = _search_shards(points, max_distance, shard_size, lambda pairs, _: pairs)
    return pairs.selectExpr(
        "least(a, b) a", "greatest(a, b) b", "bit_count(a ^ b) distance"
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int, scratch: ScratchDir
) -> DataFrame:
    """Return one row per ``fingerprint``, with its minimum ``member`` and component ``root``."""
    points = scratch.hold(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    edges = _search_shards(
        points.select("fingerprint"), max_distance, shard_size, _build_spanning_forest
    )
    roots = connected_components(edges, scratch).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = points.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 250_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Transitively group documents whose fingerprints differ by at most ``max_distance`` bits.

    Returns one row per input row: the id, ``fingerprint`` and ``component_id``, the minimum id in
    its group. Other columns are ignored. Null and blank texts all have fingerprint zero, so they
    share a group. Rows with a null id are grouped normally, but ``component_id`` is null only if
    every id in the group is null. ``shard_size`` is the target number of fingerprints per task and
    does not affect the result.
    """
    scratch = ScratchDir(docs.sparkSession)
    texts = repartition_for_parallelism(
        docs.select(col(id_column).alias("member"), col(text_column).alias("text"))
    )
    fingerprints = texts.select(
        "member", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = scratch.hold(fingerprints)
    points = _cluster_fingerprints(fingerprints, max_distance, shard_size, scratch)
    component_ids = points.groupBy("root").agg(F.min("member").alias("component_id"))
    labeled_points = salted_join(
        points.drop("member"), component_ids, "root", salt_by=["fingerprint"]
    )
    grouped = salted_join(
        fingerprints, labeled_points, "fingerprint", salt_by=["member"]
    )
    return grouped.select(col("member").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 250_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``group_near_duplicates``.

    The row with the minimum id is kept, with nulls ordered last. Exact duplicates are also removed.
    """
    scratch = ScratchDir(docs.sparkSession)
    row_key = build_row_key(id_column, text_column)
    member = struct(col(id_column).isNull().alias("unnamed"), row_key.alias("identity"))
    fingerprints = repartition_for_parallelism(
        docs.select(id_column, text_column)
    ).select(
        member.alias("member"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    fingerprints = scratch.hold(fingerprints)
    join_key = temp_column_name()
    groups = _cluster_fingerprints(
        fingerprints, max_distance, shard_size, scratch
    ).groupBy("root")
    keys_to_keep = scratch.hold(
        groups.agg(F.min("member")["identity"].alias(join_key)).select(join_key)
    )
    # Duplicate rows are combined map-side. Matching key types let the join reuse that shuffle.
    keyed_docs = docs.withColumn(
        join_key, row_key.cast(keys_to_keep.schema[join_key].dataType)
    )
    if not fingerprints.groupBy("member").count().filter("count > 1").isEmpty():
        keyed_docs = keyed_docs.dropDuplicates([join_key])
    return keyed_docs.join(keys_to_keep.hint("shuffle_hash"), join_key, "semi").drop(
        join_key
    )
