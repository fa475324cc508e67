"""Test collocation mining against brute-force phrase counts, and the trie against its key set."""

import random
import re
from collections import Counter
from itertools import chain, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from casewright import crosscheck
from casewright.llm import collocations, queries, rare_words
from casewright.llm.arrays import sizes_to_offsets
from casewright.llm.collocations import mine_collocations
from casewright.llm.double_array import ROOT, DoubleArrayTrie
from casewright.llm.phrase_counts import frequent_phrases
from casewright.sources.folders import ScratchDir
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, table
from tests.support import assert_same_rows, query_duckdb

TEXTS_SCHEMA = "lang string, text string"


def reference_counts(rows: list[tuple], min_count: int, max_words: int = 5) -> dict:
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = tuple(re.findall("[^ \t]+", clause))
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update((lang, words[start:end]) for end in ends)
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_ranking(
    freq: dict, absorbed_percent: int = 100, top: int = 2000
) -> list[tuple]:
    absorbed, scored = set(), []
    for (lang, words), count in freq.items():
        subphrases = (
            words[i:j]
            for j in range(len(words) + 1)
            for i in range(j)
            if j - i < len(words)
        )
        absorbed |= {
            (lang, sub)
            for sub in subphrases
            if 100 * count >= absorbed_percent * freq[lang, sub]
        }
    for (lang, words), count in freq.items():
        if len(words) > 1 and (lang, words) not in absorbed:
            total = freq[lang, ()]
            splits = [
                (k, freq[lang, words[:k]], freq[lang, words[k:]])
                for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (1000 * count * total // (x * y), k, x, y) for k, x, y in splits
            )
            scored.append((lang, " ".join(words), count, left, right, total, score))
    scored.sort(key=lambda row: (row[0], -row[6], -row[2], row[1].encode()))
    by_language = (
        enumerate(rows, 1) for _, rows in groupby(scored, lambda row: row[0])
    )
    return [
        (row[0], rank, *row[1:])
        for rows in by_language
        for rank, row in rows
        if rank <= top
    ]


def make_repetitive_docs(n_docs: int) -> list[tuple]:
    """Generate texts from a small vocabulary so that long phrases repeat, tie and nest."""
    rng = random.Random(0)
    words = [*"aAbÉé😀\uffff\0\x1c", "x\xa0y", "new york city", "b b"]
    separators = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\x0b", "?!"]
    texts = (
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )
        for _ in range(n_docs)
    )
    return [
        (rng.choice(["en", "a", "", "und", None]), text.strip(" ")) for text in texts
    ]


@given(st.data(), st.sampled_from([1, 3, 256, 257, 70_000]))
def test_trie_accepts_exactly_its_keys(data, n_symbols):
    symbols = st.integers(0, n_symbols - 1)
    keys = data.draw(
        st.lists(st.lists(symbols, max_size=4).map(tuple), unique=True, max_size=60)
    )
    flat_keys = np.array(list(chain.from_iterable(keys)), np.int64)
    trie = DoubleArrayTrie(flat_keys, sizes_to_offsets(map(len, keys)), n_symbols)
    key_by_state = dict(zip(trie.accepting.tolist(), keys))
    for probe in keys + [(*key[:2], data.draw(symbols | st.just(-1))) for key in keys]:
        states = np.array([ROOT])
        for symbol in probe:
            _, states = trie.advance(states, np.full(len(states), symbol))
        matched_keys = [
            key_by_state[state] for state in states.tolist() if state in key_by_state
        ]
        assert matched_keys == [probe] * (probe in keys)


def test_large_trie_is_densely_packed():
    keys = np.unique(np.random.default_rng(0).zipf(1.2, (60_000, 3)) % 70_000, axis=0)
    trie = DoubleArrayTrie(keys.ravel(), np.arange(len(keys) + 1) * 3, 70_000)
    states = np.full(len(keys), ROOT)
    for column in keys.T:
        _, states = trie.advance(states, column)
    assert states.tolist() == trie.accepting.tolist() and len(
        set(states.tolist())
    ) == len(keys)
    assert (trie._check >= 0).mean() > 0.95


def test_sample_collocations_match_duckdb(spark, sample_dir):
    expected = query_duckdb(
        sample_dir, crosscheck.build_sql_statement("phrase_collocations")
    )
    assert len(expected) > 10
    assert_same_rows(queries.phrase_collocations(spark, sample_dir), expected)


def test_sample_phrase_counts_match_reference_at_low_min_count(spark, sample_dir):
    rows = [
        (row["lang"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    actual = frequent_phrases(
        table(spark, rows, TEXTS_SCHEMA).repartition(5), 4, 3
    ).collect()
    expected = [
        (lang, " ".join(words), n)
        for (lang, words), n in reference_counts(rows, 4, 3).items()
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_handles_edge_case_rows_and_ties(spark, eager_salting):
    rows = (
        make_repetitive_docs(150)
        + [("en", text) for text in EDGE_CASE_TEXTS] * 4
        + [("la", "la " * 200_000)]
    )
    docs_df = (
        table(spark, rows, TEXTS_SCHEMA)
        .repartition(3)
        .withColumn("phrase", lit("mine"))
    )
    actual = mine_collocations(docs_df, min_count=4).collect()
    assert sorted(map(tuple, actual)) == reference_ranking(reference_counts(rows, 4))


def test_matches_reference_with_small_blocks_and_top_limit(spark):
    docs_df = table(spark, make_repetitive_docs(150), TEXTS_SCHEMA).repartition(2)
    actual = mine_collocations(
        docs_df, 4, absorbed_percent=60, top=25, block_bytes=10_000
    ).collect()
    assert sorted(map(tuple, actual)) == reference_ranking(
        reference_counts(make_repetitive_docs(150), 4), 60, 25
    )


def make_docs_with_rare_names(n_docs: int) -> list[tuple]:
    """Generate texts of common words, mixed with overlapping and nested rare-word names."""
    rng = random.Random(1)
    common_words = [f"c{n}" for n in range(12)] + ["."]
    templates = [
        "A{0} b{0}",
        "a{0} b{0} c1 d{0}",
        "e{0} c2 c3 c4 f{0}",
        "g{0} h{0} i{0}",
        "b{0} c5",
    ]
    names = [
        template.format(n)
        for n in range(8)
        for template in templates
        for _ in range(3 + n)
    ]
    texts = [rng.choices(common_words, k=60) for _ in range(n_docs)]
    for name in names:
        rng.choice(texts).insert(rng.randrange(61), name)
    return [("named", " ".join(words)) for words in texts]


@pytest.mark.parametrize("filter_bytes", [0, 1 << 20])
def test_excerpts_preserve_exact_counts_of_anchored_phrases(spark, filter_bytes):
    rows = (
        make_docs_with_rare_names(100)
        + [("odd", text or "") for text in EDGE_CASE_TEXTS] * 4
    )
    texts_df = table(spark, rows, TEXTS_SCHEMA)
    freq = reference_counts(rows, 4)
    words_df = rare_words.find_frequent_words(texts_df, 4)
    expected = [
        (lang, "".join(key), n) for (lang, key), n in freq.items() if len(key) < 2
    ]
    assert sorted(map(tuple, words_df.drop("hash").collect())) == sorted(expected)
    anchors_df = words_df.filter("phrase != '' AND count <= 7")
    excerpts_df = rare_words.extract_excerpts(
        texts_df, anchors_df, 4, filter_bytes, ScratchDir(spark)
    )
    excerpt_freq = reference_counts(excerpts_df.collect(), 4)
    anchored = {
        key: n
        for key, n in freq.items()
        if any(freq[key[0], (w,)] <= 7 for w in key[1])
    }
    assert len(anchored) > 50 and anchored.items() <= excerpt_freq.items()
    assert all(n <= freq[key] for key, n in excerpt_freq.items())


@pytest.mark.parametrize(
    ("others", "mined_shares"), [(0, [0.03, 0.25]), (9, [0.03, 0.25, 0.01])]
)
def test_mining_rarest_words_first_preserves_ranking(
    spark, monkeypatch, others, mined_shares
):
    rows = (
        make_docs_with_rare_names(400)
        + [(None, "too few phrases"), ("void", None)] * others
    )
    input_sizes = []

    def spy_frequent_phrases(texts_df, *args):
        input_sizes.append(texts_df.agg(F.sum(length("text"))).first()[0])
        return frequent_phrases(texts_df, *args)

    monkeypatch.setattr(collocations, "frequent_phrases", spy_frequent_phrases)
    docs_df = ScratchDir(spark).hold(table(spark, rows, TEXTS_SCHEMA))
    actual = mine_collocations(docs_df, min_count=4, top=8, first_excerpts=30).collect()
    assert sorted(map(tuple, actual)) == reference_ranking(
        reference_counts(rows, 4), top=8
    )
    total_chars = sum(len(text or "") for _, text in rows)
    assert all(
        size < share * total_chars
        for size, share in zip(input_sizes, mined_shares, strict=True)
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    scale = 10**13
    freq = {
        ("en", ()): 9 * scale - 1,
        ("en", ("a",)): 3 * scale,
        ("en", ("b",)): 3 * scale + 3,
    }
    freq |= {("en", ("a", "b")): scale + 1}
    rows = [(lang, " ".join(words), count) for (lang, words), count in freq.items()]
    counts_df = table(spark, rows, "lang string, phrase string, count long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    (actual,) = mine_collocations(table(spark, [], TEXTS_SCHEMA)).collect()
    assert [tuple(actual)] == reference_ranking(freq) and actual.score == 999


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "too rare")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert mine_collocations(table(spark, rows, TEXTS_SCHEMA)).collect() == []
