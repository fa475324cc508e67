import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casewright import crosscheck
from casewright.llm import queries
from casewright.llm.arrays import WordBatch
from casewright.llm.recompression import compute_anchors, compute_signatures
from casewright.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_balanced_partitions,
    write_data_dir,
    fixed_partitions,
    make_skewed_docs,
    prose,
    read_table_rows,
    table,
    split_words,
)
from tests.support import assert_same_rows, query_duckdb, get_executed_plan


def reference_dedup(docs, window):
    """Yield each document's ID, word count, removed word count and deduplicated text."""

    def enumerate_ngrams(text):
        words = split_words(text)
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    min_doc_ids = {}
    for doc_id, text in docs:
        for _, ngram in enumerate_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in docs:
        duplicate_starts = [
            pos
            for pos, ngram in enumerate_ngrams(text)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        kept_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        yield doc_id, len(split_words(text)), len(removed_positions), " ".join(
            kept_words
        )


def assert_matches_reference(df, docs, window):
    rows = remove_duplicate_substrings(df, window).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.kept_text)))
        for r in rows
    ]
    assert Counter(actual) == Counter(reference_dedup(docs, window))


small_vocab_words = st.lists(st.sampled_from([b"a", b"bb", b"c", b"dddd"]), max_size=30)


@settings(max_examples=200, deadline=None)
@given(
    small_vocab_words,
    small_vocab_words,
    small_vocab_words.filter(lambda words: len(words) >= 2),
)
def test_anchor_is_independent_of_context(prefix, suffix, passage):
    _, (standalone_anchor,) = compute_anchors(
        WordBatch([b" ".join(passage)]), len(passage)
    )
    _, embedded_anchors = compute_anchors(
        WordBatch([b" ".join(prefix + passage + suffix)]), len(passage)
    )
    assert embedded_anchors[len(prefix)] == standalone_anchor


@pytest.mark.parametrize(
    ("alphabet", "window"), [("ab", 2), ("ab", 13), ("abc", 5), ("aab", 40)]
)
def test_signatures_match_iff_windows_are_equal(alphabet, window):
    rng = random.Random(window)
    words = WordBatch(" ".join(rng.choices(alphabet, k=n)).encode() for n in range(300))
    starts, signature_halves = compute_signatures(words, window)
    ngrams = [tuple(words.items[start : start + window]) for start in starts]
    for half in signature_halves.tolist():
        assert len(set(ngrams)) == len(set(half)) == len(set(zip(ngrams, half)))


def test_skewed_input_is_balanced_across_partitions(spark, no_broadcasts):
    with fixed_partitions(spark, 16):
        assert_balanced_partitions(
            remove_duplicate_substrings(make_skewed_docs(spark)), 6_000
        )


@pytest.mark.parametrize("n_copies", [1, 50])
def test_text_column_is_shuffled_once(spark, tmp_path, no_broadcasts, n_copies):
    docs = [
        {"doc_id": n, "text": prose(n % 9, 20)} for n in [*range(50), *[99] * n_copies]
    ]
    result_df = queries.substring_dedup(spark, write_data_dir(tmp_path, docs))
    result_df.collect()
    final_plan = get_executed_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("text:string") == 1


def test_longer_windows_produce_fewer_distinct_anchors():
    words = WordBatch([prose(1, 5_000).encode()])
    n_short_anchors, n_long_anchors = (
        len(set(compute_anchors(words, window)[1].tolist())) for window in (13, 100)
    )
    assert n_long_anchors < n_short_anchors / 4 and n_short_anchors < 2_500


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = {
        (doc_id, n_words, n_removed, hashlib.sha256(kept_text.encode()).hexdigest())
        for doc_id, n_words, n_removed, kept_text in reference_dedup(docs, 13)
    }
    actual = queries.substring_dedup(spark, sample_dir).toArrow()
    assert {tuple(row.values()) for row in actual.to_pylist()} == expected
    assert_same_rows(
        actual,
        query_duckdb(sample_dir, crosscheck.build_sql_statement("substring_dedup")),
    )


@pytest.mark.parametrize("window", [2, 13])
def test_repetitive_text_and_edge_cases_match_brute_force(spark, window):
    rng = random.Random(window)
    shared_passage = prose(0, 13)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    texts += [
        "a " * 500,
        "a " * 13,
        "a " * 12,
        "a b " * 300,
        *EDGE_CASE_TEXTS,
        prose(9, 150_000),
    ]
    texts += [
        f"{prose(n, 20)}\n{shared_passage}\t{prose(-n - 99, 5)}" for n in range(1, 40)
    ]
    docs = list(enumerate(texts, -5))
    docs += [
        docs[-1],
        (None, shared_passage),
        (500, shared_passage),
        (500, prose(77, 30)),
        (501, prose(9, 40)),
    ]
    rng.shuffle(docs)
    docs_df = (
        table(spark, docs)
        .repartition(5)
        .selectExpr("*", "1 AS doc", "2 AS marks", "3 n_words")
    )
    assert_matches_reference(docs_df, docs, window)


def test_kept_text_preserves_line_breaks(spark):
    docs_df = table(spark, [(1, "b c d"), (2, "one\ntwo  b c\td three\nfour")])
    row = remove_duplicate_substrings(docs_df, window=3).filter("doc_id = 2").first()
    assert row.kept_text == "one\ntwo  three\nfour"
    assert [tuple(span) for span in row.removed] == [(2, 5)]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []


def test_same_words_are_removed_from_all_duplicate_rows(spark):
    passage, unique_text = prose(1, 20), prose(2, 5)
    docs = [
        (1, passage),
        (2, f"{unique_text} {passage}"),
        (2, f"{passage} {unique_text}"),
        (None, passage),
    ] * 300
    actual = (
        remove_duplicate_substrings(table(spark, docs))
        .groupBy("doc_id", "kept_text")
        .count()
        .collect()
    )
    assert {tuple(row) for row in actual} == {
        (1, passage, 300),
        (2, f"{unique_text} ", 300),
        (2, unique_text, 300),
        (None, passage, 300),
    }
