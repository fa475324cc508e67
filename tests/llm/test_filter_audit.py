"""Test the filter audit against a reference that applies every filter order to every document."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from casewright import crosscheck
from casewright.llm import queries, spans
from casewright.llm.byte_transducer import ByteTransducer
from casewright.llm.filter_audit import audit_filters, compute_filter_signals
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    prose,
    read_table_rows,
    table,
    split_words,
)
from tests.support import assert_same_rows, query_duckdb, get_executed_plan, records

TEXT_FRAGMENTS = [
    "a",
    "Z",
    "é",
    "😀",
    "#",
    "|",
    "\0",
    " ",
    "\t\r",
    "\x85",
    "\xa0",
    "eightlet",
    "x" * 17,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
)


def reference_counts(text: str) -> dict:
    return {
        "n_words": len(split_words(text)),
        "n_distinct_words": len(set(split_words(text))),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_code_points": len(text),
        "n_symbols": len(re.findall("[#$%&*|]", text)),
    }


def get_failed_filters(docs: list[dict]) -> dict[int, set[str]]:
    seen, failed_filters = set(), {}
    for doc in sorted(docs, key=lambda doc: doc["doc_id"]):
        text = doc.get("text") or ""
        n_words, n_distinct, n_capitals, n_chars, n_symbols = reference_counts(
            text
        ).values()
        failures = (
            n_words < 200,
            2 * n_distinct < n_words,
            50 * n_capitals > n_chars,
            n_symbols,
            text in seen,
        )
        failed_filters[doc["doc_id"]] = {
            name for name, failed in zip("ABCDE", failures) if failed
        }
        seen.add(text)
    return failed_filters


def reference_audit(docs: list[dict], labels: list[dict]) -> list[dict]:
    failed_filters = get_failed_filters(docs)
    ids_by_source = defaultdict(set)
    rows = []
    good_ids, toxic_ids = (
        {r["doc_id"] for r in labels if r[name] == 1} for name in ("quality", "toxic")
    )
    for doc in docs:
        ids_by_source[doc.get("source") or ""].add(doc["doc_id"])
    shapley = Counter()
    for source, doc_ids in ids_by_source.items():
        for order in map("".join, permutations("ABCDE")):
            remaining = doc_ids
            for step, name in enumerate(order, 1):
                failing = {doc for doc in doc_ids if name in failed_filters[doc]}
                removed = remaining & failing
                remaining = remaining - failing
                shapley[source, name] += len(removed)
                counts = {
                    "kept": len(remaining),
                    "removed": len(removed),
                    "redundant": len(failing - removed),
                    "unique_fails": sum(
                        failed_filters[doc] == {name} for doc in failing
                    ),
                    "good_lost": len(removed & good_ids),
                    "toxic_lost": len(removed & toxic_ids),
                }
                rows.append(
                    {"part": source, "filter_order": order, "step": step} | counts
                )
    return [
        r | {"shapley": shapley[r["part"], r["filter_order"][r["step"] - 1]]}
        for r in rows
    ]


@given(TEXTS)
def test_transducer_counts_match_reference(texts):
    counts = ByteTransducer("#$%&*|").count(pa.array(["cut off", *texts])[1:])
    assert counts.to_pylist() == [reference_counts(text) for text in texts]


def test_distinct_word_count_is_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        spans, "combine", lambda left, right: np.full_like(left, 2**64 - 1)
    )
    texts = [
        "a b a a\0 " + "long" * 9 + " " + "long" * 8 + "lang " + "long" * 9,
        "a b",
        "",
    ]
    counts = ByteTransducer("").count(pa.array(texts))
    assert counts.field("n_distinct_words").to_pylist() == [5, 2, 0]


def test_sample_audit_matches_reference_and_duckdb(spark, sample_dir):
    expected = reference_audit(
        read_table_rows(sample_dir, "documents"), read_table_rows(sample_dir, "labels")
    )
    actual = queries.filter_interactions(spark, sample_dir).toArrow()
    assert_same_rows(actual, expected)
    assert_same_rows(
        actual,
        query_duckdb(sample_dir, crosscheck.build_sql_statement("filter_interactions")),
    )


def test_handles_edge_case_texts_and_threshold_boundaries(spark, tmp_path):
    hundred_words = " ".join(f"w{n}" for n in range(100))
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 199),
        prose(2, 200),
        f"{hundred_words} {hundred_words}",
    ]
    texts += [
        f"{hundred_words} {hundred_words} w0",
        "A" + "é" * 49,
        "A" + "é" * 48,
        prose(2, 200),
        "x",
        "5%",
    ]
    sources = ["a", None, ""]
    docs = [
        {"doc_id": -n, "text": text, "source": sources[n % 3]}
        for n, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": -n, "quality": (1, 0, None)[n % 3], "toxic": n % 2}
        for n in range(3, 30)
    ]
    audit_df = queries.filter_interactions(
        spark, write_data_dir(tmp_path, docs, labels * 2)
    )
    assert dict(audit_df.dtypes)["step"] == "int"
    assert_same_rows(audit_df, reference_audit(docs, labels))


def test_flags_duplicates_with_null_ids_repeated_ids_and_hot_key(spark, eager_salting):
    rows = [(None, "x"), (2, "x"), (2, "x"), (5, None), (6, ""), (None, "y"), (7, "y")]
    rows += [(n, "x") for n in range(10, 100)]
    signals_df = compute_filter_signals(
        table(spark, rows).withColumn("n_words", lit("old"))
    )
    assert (
        "_salt" in get_executed_plan(signals_df)
        and dict(signals_df.dtypes)["n_words"] == "bigint"
    )
    actual = records(signals_df)
    assert len(actual) == len(rows)
    assert sorted(row["doc_id"] for row in actual if row["is_copy"]) == [
        6,
        *range(10, 100),
    ]


def test_supports_custom_filters(spark):
    docs_df = table(
        spark, [("s", 1), ("s", 9), ("s", 10), ("s", None)], "source string, part long"
    )
    audit_df = audit_filters(docs_df, {"odd": "part % 2 = 1", "large": "part > 5"})
    assert sorted(map(tuple, audit_df.collect())) == [
        ("s", "large>odd", 1, 2, 2, 0, 1, 3),
        ("s", "large>odd", 2, 1, 1, 1, 1, 3),
        ("s", "odd>large", 1, 2, 2, 0, 1, 3),
        ("s", "odd>large", 2, 1, 1, 1, 1, 3),
    ]
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit_filters(docs_df, {})


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.filter_interactions(spark, write_data_dir(tmp_path, [])).count() == 0
