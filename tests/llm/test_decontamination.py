import random
import re

import pyarrow as pa
import pytest

from casewright.llm import decontamination, queries
from casewright.llm.arrays import WordBatch
from tests.llm.support import EDGE_CASE_TEXTS, prose, read_table_rows, table
from tests.support import get_executed_plan

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def reference_matches(text, items):
    doc_shingles = shingles(text)
    scores = [
        (item_id, len(ngrams & doc_shingles) / len(ngrams))
        for item_id, ngrams in items
        if ngrams
    ]
    return [
        (item_id, containment) for item_id, containment in scores if containment >= 0.8
    ]


def test_sample_documents_match_brute_force(spark, sample_dir):
    items = [
        (row["item_id"], shingles(row["text"]))
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    expected = {
        row["doc_id"]: ",".join(
            str(item_id) for item_id, _ in reference_matches(row["text"], items)
        )
        for row in read_table_rows(sample_dir, "documents")
    }
    actual = queries.benchmark_decontamination(spark, sample_dir).collect()
    assert {row.doc_id: row["items"] for row in actual} == expected
    assert (
        0 < sum(row.contaminated for row in actual) == sum(map(bool, expected.values()))
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 6_000])
def test_partial_copies_of_varying_size_match_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = [
        (n, prose(n, size)) for n, size in enumerate([5, 6, 9, 14, 30, 70, 200, 1_500])
    ]
    docs = []
    for doc_id in range(400):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.7, 1.05))])
        padding = rng.choice([0, 3, 2_000])
        docs.append(
            (doc_id, f"{prose(doc_id + 100, padding)} “{excerpt.upper()}”, and so on")
        )
    item_shingles = [(item_id, shingles(text)) for item_id, text in items]
    result_df = decontamination.find_benchmark_items(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA), block_bytes=block_bytes
    )
    actual = {
        row.doc_id: list(map(tuple, row.matches))
        for row in result_df.drop("text").collect()
    }
    assert actual == {
        doc_id: reference_matches(text, item_shingles) for doc_id, text in docs
    }


def test_sketches_prune_unrelated_documents_before_verification():
    items = pa.table(
        {"text": [prose(n, 40) for n in range(50)], "item_ids": [[1]] * 50}
    )
    index = decontamination.ContainmentIndex(items, 5, 0.8)
    texts = [prose(n + 50, 500) + " " + prose(n, 6) for n in range(50)] + [prose(7, 40)]
    assert list(index.candidates(WordBatch(text.encode() for text in texts))) == [
        (50, 7)
    ]


def find_matching_item_ids(spark, texts, items):
    docs_df = table(spark, enumerate(texts))
    items_df = table(spark, enumerate(items), ITEMS_SCHEMA)
    rows = sorted(decontamination.find_benchmark_items(docs_df, items_df).collect())
    return [[match.item_id for match in row.matches] for row in rows]


def test_short_items_require_full_match(spark):
    items = [
        "Kites",
        "green tea",
        "Who flew first?",
        "name the red planet",
        prose(1, 9),
        "?!",
    ]
    texts = [f"{prose(2, 50)} {item.upper()}, {prose(3, 50)}" for item in items]
    texts += [
        "green tea",
        " ".join(items),
        "kitesurf, tea green, who first flew, name the red",
    ]
    expected = [[0], [1], [2], [3], [4], [], [1], [0, 1, 2, 3, 4], []]
    assert find_matching_item_ids(spark, texts, items) == expected


def test_matches_items_in_text_without_spaces(spark):
    # Synthetic questions and texts.
    items = [
        "世界上最高的山峰是哪一座山？",
        "绿茶",
        "コーヒーはどこですか",
        "แมวกินอะไร",
    ]
    texts = [f"请问{item}谢谢" for item in items]
    texts += [
        "他问世界上最高的山峰是哪一座呢",
        "世界上最高的楼是绿色的茶馆",
        "วันนี้แมวกินอะไรดี",
    ]
    assert find_matching_item_ids(spark, texts, items) == [
        [0],
        [1],
        [2],
        [3],
        [0],
        [],
        [3],
    ]


def test_handles_edge_case_rows(spark):
    item = prose(1, 9)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "x"),
        (5, "12 34"),
    ]
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, item),
        (20, prose(1, 8)),
        (21, prose(1, 7)),
    ] * 2
    docs_df = table(spark, docs).selectExpr("*", "'mine' AS matches")
    actual = decontamination.find_benchmark_items(
        docs_df, table(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert len(actual) == len(docs)
    assert {
        row.doc_id: list(map(tuple, row.matches)) for row in actual if row.matches
    } == {
        None: [(None, 1.0), (1, 1.0)],
        3: [(4, 1.0)],
        4: [(5, 1.0)],
        20: [(None, 0.8), (1, 0.8)],
    }
    clean_rows = decontamination.drop_contaminated(
        docs_df, table(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert len(clean_rows) == len(docs) - 8 and {row.matches for row in clean_rows} == {
        "mine"
    }


def test_handles_empty_tables_and_avoids_shuffle(spark):
    docs_df = table(spark, [(1, "a b c d e")])
    items_df = table(spark, [(1, "a b c d e")], ITEMS_SCHEMA)
    assert (
        decontamination.drop_contaminated(
            docs_df, table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert decontamination.drop_contaminated(table(spark, []), items_df).count() == 0
    plan = get_executed_plan(decontamination.drop_contaminated(docs_df, items_df))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
