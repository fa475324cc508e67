import random
import zlib
from collections import Counter

import numpy as np
import pytest

from casewright.llm import language_id, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    prose,
    read_table_rows,
    table,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    docs = queries.read(spark, sample_dir, "documents")
    return language_id.train_language_model(docs.filter("doc_id % 2 = 0"))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    result = queries.language_identification(spark, sample_dir).collect()
    assert len(result) == len(labels) and all(0 <= row.score <= 1 for row in result)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in result]) < 0.01


def test_scores_of_short_texts_are_calibrated(spark, sample_dir, model):
    rng = random.Random(0)
    held_out = [
        row for row in read_table_rows(sample_dir, "documents") if row["doc_id"] % 2
    ]
    by_language = [
        [row for row in held_out if row["lang"] == lang] for lang in model.languages
    ]
    sampled = [rng.choice(rows) for rows in by_language for _ in range(500)]
    words = [(rng.choice(row["text"].split()), row["lang"]) for row in sampled]
    result = language_id.identify_language(
        table(spark, words, LABELLED_SCHEMA), model
    ).collect()
    correct = np.array([row.lang_pred == row.lang for row in result])
    rejected = np.array([row.rejected for row in result])
    assert abs(np.mean([row.score for row in result]) - correct.mean()) < 0.08
    assert correct[rejected].mean() < 0.6 < 0.8 < correct[~rejected].mean()


def test_rejection_rate_stays_low_with_noisy_labels(spark, sample_dir):
    docs = queries.read(spark, sample_dir, "documents")
    noisy_df = docs.selectExpr("text", "if(doc_id % 15 = 0, 'de', lang) AS lang")
    model = language_id.train_language_model(noisy_df, max_texts=500)
    assert language_id.drop_rejected(docs, model).count() > 0.85 * docs.count()


def test_prediction_uses_full_text(spark, sample_dir, model):
    docs = read_table_rows(sample_dir, "documents")
    en, de = (
        " ".join(d["text"] for d in docs if d["lang"] == lang) for lang in ("en", "de")
    )
    mixed_df = table(spark, [(1, en[:70_000] + " " + de * 2)])
    assert language_id.identify_language(mixed_df, model).first().lang_pred == "de"


def test_handles_edge_case_rows_and_unseen_scripts(spark, model):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "Это предложение написано на другом языке."),
    ] * 2
    df = table(spark, docs).selectExpr("*", "'mine' AS score", "true AS rejected")
    result = language_id.identify_language(df, model).collect()
    assert len(result) == len(docs)
    for row in result:
        if row.doc_id in (0, 1, 2, 4):
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)
        else:
            assert row.lang_pred in model.languages and (
                row.rejected or row.doc_id is not None
            )
    accepted = language_id.drop_rejected(df, model).collect()
    assert len(accepted) == sum(not row.rejected for row in result)
    assert all(row.score == "mine" for row in accepted)


def test_training_on_small_input_is_independent_of_row_order(spark):
    rows = [
        ("aa ab ba", "x"),
        ("zz zy yz", "y"),
        ("zz zy yz", "y"),
        ("qq", None),
        (None, "n"),
    ]
    first, second = (
        language_id.train_language_model(table(spark, ordered_rows, LABELLED_SCHEMA))
        for ordered_rows in (rows, rows[::-1])
    )
    assert first.languages == ("x", "y") and np.array_equal(
        first.embeddings, second.embeddings
    )
    result = language_id.identify_language(
        table(spark, [(1, "AB"), (2, "zy!")]), first
    ).collect()
    assert [row.lang_pred for row in result] == ["x", "y"]


def test_chunked_scoring_matches_reference_mean_and_softmax(spark, sample_dir, model):
    def hash_to_bucket(ngram):
        hashed = 1
        for char in ngram:
            hashed = ((hashed ^ hashed >> 15) + ord(char)) * 0x9E3779B1 % 2**32
        return max(hashed >> 14, 1)

    texts = [
        row["text"][:n]
        for row, n in zip(read_table_rows(sample_dir, "documents"), range(2, 40))
    ]
    texts.insert(20, " ".join(texts) * 100)
    for row in language_id.identify_language(
        table(spark, enumerate(texts)), model
    ).collect():
        words = "".join(c if c.isalpha() else " " for c in row.text.lower()).split()
        padded = (f"\0{word}\0" for word in words)
        ngrams = [
            w[i : i + n]
            for w in padded
            for n in range(1, 5)
            for i in range(len(w) - n + 1)
        ]
        buckets = [hash_to_bucket(ngram) for ngram in ngrams if ngram != "\0"]
        logits = model.embeddings[buckets].mean(axis=0, dtype=float) @ model.output
        logits *= model.sharpness * len(buckets) ** model.length_power
        exp_logits = np.exp(logits - logits.max())
        assert row.lang_pred == model.languages[exp_logits.argmax()]
        assert row.score == pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-4)


def test_ties_are_broken_alphabetically(spark, model):
    uniform_model = model._replace(embeddings=np.zeros_like(model.embeddings))
    result = language_id.identify_language(
        table(spark, [(1, "the")]), uniform_model
    ).first()
    assert result[2:] == (min(model.languages), 1 / len(model.languages), True)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    docs = read_table_rows(sample_dir, "documents")[:120]
    altered = [
        d | {"lang": "xx"} if zlib.crc32(b"%d" % d["doc_id"]) % 4 == 2 else d
        for d in docs
    ]
    first, second = (
        sorted(
            queries.language_identification(
                spark, write_data_dir(tmp_path / name, rows)
            ).collect()
        )
        for name, rows in {"true": docs, "altered": altered}.items()
    )
    assert altered != docs and first == second


@pytest.mark.parametrize("n_texts", [1, 20, 99, 100])
def test_rejects_unseen_language_with_small_training_set(spark, sample_dir, n_texts):
    rows = [
        (row["text"], row["lang"])
        for row in read_table_rows(sample_dir, "documents")[:n_texts]
    ]
    model = language_id.train_language_model(table(spark, rows, LABELLED_SCHEMA))
    texts = [(0, rows[0][0]), (1, "Это предложение написано на другом языке.")]
    assert language_id.drop_rejected(table(spark, texts), model).collect() == texts[:1]


def test_stratified_sample_fills_each_language_quota(spark):
    sizes = {f"l{n}": 1 + 4 * n * n for n in range(21)}
    rows = [
        (prose(k, 3) + lang, lang) for lang, size in sizes.items() for k in range(size)
    ] * 2
    sample = language_id._sample_per_language(
        table(spark, rows, LABELLED_SCHEMA), "text", "lang", max_texts=200
    )
    assert Counter(row.lang for row in sample.collect()) == {
        k: min(n, 9) for k, n in sizes.items()
    }


def test_empty_training_set(spark):
    model = language_id.train_language_model(table(spark, [], LABELLED_SCHEMA))
    result = language_id.identify_language(
        table(spark, [(1, "words"), (2, None)]), model
    ).collect()
    assert [row[2:] for row in result] == [("und", 0.0, False), ("und", 0.0, True)]
    assert language_id.identify_language(table(spark, []), model).collect() == []
