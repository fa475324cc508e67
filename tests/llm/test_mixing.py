"""Tests for source mixing: targets match an exact reference and samples meet their guarantees."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from casewright.llm import mixing, queries
from casewright.llm.mixing import (
    assign_cyclic_weights,
    interleave,
    plan_mix,
    repeat_rows,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    read_table_rows,
    table,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan, records

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(
    sizes: dict, weights: dict, budget_ratio: Fraction, max_epochs: Fraction
) -> dict:
    capped, budget = {}, budget_ratio * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in capped]:
        level = Fraction(budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [s for s in uncapped if level * weights[s] > max_epochs * sizes[s]]
        if not over_cap:
            return capped | {source: level * weights[source] for source in uncapped}
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def assert_meets_targets(
    plan_rows: list[dict], weights: dict, budget_ratio: float, max_epochs: int
):
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    targets = reference_targets(
        sizes, weights, Fraction(budget_ratio), Fraction(max_epochs)
    )
    for source, rows in by_source.items():
        full_epochs = targets[source] // max(sizes[source], 1)
        for row in rows:
            assert row["source_size"] == sizes[source]
            assert row["target"] == pytest.approx(float(targets[source]), rel=1e-12)
            assert row["taken"] in (
                full_epochs * row["size"],
                (full_epochs + 1) * row["size"],
            )
            assert (
                row["taken"] == row["repeats"] * row["size"] <= max_epochs * row["size"]
            )
        abs_error = abs(sum(row["taken"] for row in rows) - targets[source])
        assert abs_error <= (max(row["size"] for row in rows) + 1) / 2


def assign_weights_round_robin(sources, weights=(5, 2, 1)) -> dict:
    return dict(
        zip(sorted(set(sources), key=lambda name: (name is None, name)), cycle(weights))
    )


def make_skewed_corpus(n_docs: int) -> list[tuple]:
    rng = random.Random(n_docs)
    sources = rng.choices(
        ["hot", *"bZé😀\uffff", "", None], [40, *range(1, 8)], k=n_docs
    )
    return [
        (n, source, int(rng.paretovariate(1.2) * 20))
        for n, source in enumerate(sources)
    ]


def test_sample_documents_meet_targets_within_tolerance(spark, sample_dir):
    docs = {row["doc_id"]: row for row in read_table_rows(sample_dir, "documents")}
    plan_rows = records(queries.source_mixing(spark, sample_dir))
    sizes = {doc_id: len(split_words(row["text"])) for doc_id, row in docs.items()}
    assert sorted((row["doc_id"], row["size"]) for row in plan_rows) == sorted(
        sizes.items()
    )
    assert_meets_targets(
        plan_rows,
        assign_weights_round_robin(row["source"] for row in docs.values()),
        1.5,
        2,
    )
    assert sum(row["taken"] for row in plan_rows) == pytest.approx(
        1.5 * sum(sizes.values()), 0.002
    )


@pytest.mark.parametrize("share", [0.25, 1.5, 3.0])
def test_targets_match_exact_water_filling(spark, share):
    rows = make_skewed_corpus(4_000)
    docs = table(spark, rows, SIZED_DOCS_SCHEMA)
    plan_df = plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), share, max_epochs=2
    )
    assert_meets_targets(
        records(plan_df), assign_weights_round_robin(row[1] for row in rows), share, 2
    )


def test_skewed_source_is_binned_iteratively_and_salted(
    spark, monkeypatch, eager_salting
):
    monkeypatch.setattr(mixing, "_MAX_BINS", 3)
    rows = make_skewed_corpus(9_000)
    weights = assign_weights_round_robin(row[1] for row in rows)
    plan_df = plan_mix(
        table(spark, rows, SIZED_DOCS_SCHEMA),
        table(spark, weights.items(), WEIGHTS_SCHEMA),
        0.75,
        2,
    )
    assert "_salt" in get_executed_plan(plan_df)
    assert_meets_targets(records(plan_df), weights, 0.75, 2)


def test_sample_depends_on_seed_not_row_order(spark):
    rows = [(n, "a", 10) for n in range(2_000)]
    weights = table(spark, [("a", 1.0)], WEIGHTS_SCHEMA)

    def sample_doc_ids(docs, seed: int) -> set[int]:
        return {
            row.doc_id
            for row in repeat_rows(plan_mix(docs, weights, 0.5, 1, seed)).collect()
        }

    baseline = sample_doc_ids(table(spark, rows, SIZED_DOCS_SCHEMA), 1)
    assert len(baseline) == 1_000 and 450 < sum(n < 1_000 for n in baseline) < 550
    assert (
        sample_doc_ids(table(spark, rows[::-1], SIZED_DOCS_SCHEMA).repartition(5), 1)
        == baseline
    )
    assert (
        440
        < len(sample_doc_ids(table(spark, rows, SIZED_DOCS_SCHEMA), 2) & baseline)
        < 560
    )


def test_interleave_preserves_target_proportions_in_every_shard(spark):
    rows = [(n, "small" if n % 10 == 0 else "large", 10) for n in range(20_000)]
    weights = table(spark, [("small", 1.0), ("large", 3.0)], WEIGHTS_SCHEMA)
    mix_df = interleave(
        plan_mix(table(spark, rows, SIZED_DOCS_SCHEMA), weights, 1.0, max_epochs=3)
    )
    sorted_rows = sorted(records(mix_df), key=lambda row: row["position"])
    shard_counts = Counter(
        (int(row["position"] * 10), row["source"]) for row in sorted_rows
    )
    sizes = {"small": 500, "large": 1_500}
    assert shard_counts == pytest.approx(
        {(n, s): sizes[s] for n in range(10) for s in sizes}, rel=0.15
    )
    epochs, ids = zip(
        *((r["epoch"], r["doc_id"]) for r in sorted_rows if r["source"] == "small")
    )
    assert list(epochs) == [1] * 2_000 + [2] * 2_000 + [3] * 1_000
    assert 400 < len(set(ids[:1_000]) & set(ids[2_000:3_000])) < 600


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, None, 10),
        (3, "", 20),
        (4, "a", None),
        (5, "a", -2),
    ]
    rows += [(6, "unlisted", 7), (7, "empty", 0), (8, "unweighted", 3)]
    docs = table(spark, rows, SIZED_DOCS_SCHEMA).withColumns(
        {"key": lit("mine"), "target": lit("old")}
    )
    weights = [
        ("a", 1.0),
        ("a", 2.0),
        (None, 1.0),
        ("", 2.0),
        ("empty", 9.0),
        ("unweighted", None),
    ]
    plan_df = plan_mix(docs, table(spark, weights, WEIGHTS_SCHEMA), 1.2, max_epochs=3)
    assert {row["key"] for row in plan_df.collect()} == {
        "mine"
    } and plan_df.count() == len(rows)
    mix_counts = Counter(
        (row.doc_id, row.epoch) for row in repeat_rows(plan_df).collect()
    )
    assert mix_counts == {(1, 1): 2, (1, 2): 2, (1, 3): 2, (None, 1): 1, (3, 1): 1}
    interleaved = interleave(plan_df.withColumn("position", lit("mine"))).collect()
    assert (
        Counter((row.doc_id, row.epoch) for row in interleaved if 0 <= row.position < 1)
        == mix_counts
    )
    assert interleave(plan_df.filter("false")).collect() == []


def test_handles_edge_case_text_sizes_and_empty_input(spark, tmp_path):
    docs = [{"doc_id": n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)]
    plan_df = queries.source_mixing(spark, write_data_dir(tmp_path / "odd", docs))
    expected = [
        {"doc_id": n, "size": len(split_words(text))}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(plan_df.select("doc_id", "size"), expected)
    assert (
        queries.source_mixing(spark, write_data_dir(tmp_path / "none", [])).count() == 0
    )
