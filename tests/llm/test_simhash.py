import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from casewright.llm import queries, simhash, vantage_tree
from casewright.llm.components import connected_components
from casewright.sources.folders import ScratchDir
from tests.llm.support import EDGE_CASE_TEXTS, prose, read_table_rows, table
from tests.support import get_executed_plan


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(docs):
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        visited, frontier = set(), {fingerprint}
        while frontier:
            visited |= frontier
            frontier = {
                b for a in frontier for b in fingerprints if (a ^ b).bit_count() <= 3
            } - visited
        ids = [
            other_id
            for (other_id, _), b in zip(docs, fingerprints)
            if b in visited and other_id is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(ids, default=None)


def make_clustered_points(n):
    """Generate random 64-bit points, random walks, and a dense cluster in the low 20 bits."""
    rng = random.Random(n)
    points = {rng.getrandbits(64) for _ in range(n)}
    for point in sorted(points)[: n // 20]:
        for _ in range(5):
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            points.add(point)
    points |= {sum(1 << bit for bit in rng.sample(range(20), 4)) for _ in range(n // 2)}
    return np.array(sorted(points), np.uint64)


@pytest.mark.parametrize("max_distance", [3, 6])
def test_finds_each_close_pair_exactly_once(spark, max_distance):
    points = make_clustered_points(2_500).view(np.int64)
    distances = np.bitwise_count((points[:, None] ^ points).view(np.uint64))
    pair_indices = np.argwhere((distances <= max_distance) & (points[:, None] < points))
    expected = Counter(map(tuple, points[pair_indices].tolist()))
    df = table(
        spark, [(None,), *zip(points.tolist()), (int(points[0]),)], "fingerprint long"
    )
    result = simhash.find_close_pairs(df, max_distance, shard_size=200).toArrow()
    assert Counter(zip(result["a"].to_pylist(), result["b"].to_pylist())) == expected


def test_large_shard_pair_count_matches_brute_force():
    points = make_clustered_points(4_000)
    is_close = np.bitwise_count(points[:, None] ^ points) <= 3
    pairs_by_tree = [
        vantage_tree.find_shard_pairs(points, points[:0], tree, 3) for tree in (0, 1)
    ]
    assert (
        sum(len(a) for pairs in pairs_by_tree for a, _ in pairs)
        == (is_close.sum() - len(points)) // 2
    )


@pytest.mark.parametrize("tree", [0, 1])
def test_sharding_splits_dense_cluster_and_limits_replication(tree):
    points = make_clustered_points(20_000)
    shard_plan = vantage_tree.plan_shards(
        points[::5], vantage_tree.get_tree_metrics(tree, 3), 64
    )
    shards = list(vantage_tree.route_to_shards(shard_plan, points))
    assert sum(len(owned) for _, owned, _ in shards) == len(points)
    assert max(len(owned) for _, owned, _ in shards) < 2 * len(points) / 64
    assert sum(len(replicas) for *_, replicas in shards) < 8 * len(points)


def test_connected_components_of_long_chain_and_star(spark, eager_salting):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(100, 400)),
        (7, 7),
        (None, 1),
    ]
    with ScratchDir(spark) as scratch:
        roots = dict(
            connected_components(
                table(spark, edges, "a long, b long"), scratch
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    result = queries.simhash_near_dedup(spark, sample_dir).collect()
    assert Counter(map(tuple, result)) == Counter(reference_groups(docs))


def test_groups_and_deduplicates_edge_case_rows(spark, eager_salting):
    long_text = prose(1, 140_000)
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "A b",
                "a\tB",
                "É b",
                "é b",
                "a b c d",
                long_text,
                long_text + " x",
            ]
        )
    )
    docs += [
        docs[3],
        docs[3],
        (None, "a b"),
        (None, "alone"),
        (None, "ALONE"),
        (3, "other text"),
    ]
    df = table(spark, docs).selectExpr(
        "*", "1 AS fingerprint", "2 AS count", "map(1, 2) root"
    )
    expected = list(reference_groups(docs))
    result = simhash.group_near_duplicates(df).collect()
    assert Counter((i, f"{f % 2**64:016x}", c) for i, f, c in result) == Counter(
        expected
    )
    deduped_df = simhash.drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [0, 3, 3, 4, 5, 6, 7, 9, 10, 11, 12, None]
    )


def test_duplicate_rows_are_partially_aggregated_before_text_shuffle(spark):
    docs = [(7, prose(7, 30))] * 500 + [(8, prose(7, 30))] * 500 + [(9, prose(9, 30))]
    deduped_df = simhash.drop_near_duplicates(table(spark, docs))
    plan = get_executed_plan(deduped_df)
    assert "partial_first(text" in plan and plan.count("hashpartitioning") == 2
    assert sorted(row.doc_id for row in deduped_df.collect()) == [7, 9]


def test_empty_input(spark):
    assert simhash.group_near_duplicates(table(spark, [])).collect() == []
