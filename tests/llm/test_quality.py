import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from casewright.llm import quality, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_balanced_partitions,
    fixed_partitions,
    make_skewed_docs,
    prose,
    read_table_rows,
    table,
    split_words,
)
from tests.support import count_shuffles_with_column

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def plain_measures(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def get_keyed_lines(doc):
    """Yield each line with its grouping key. Blank lines get an empty key."""
    previous = None
    for line in doc["text"].split("\n"):
        normalized = " ".join(split_words(re.sub("[0-9]+", "0", line.lower())))
        is_one_word_sentence = re.fullmatch(r"[^\W\d_]{1,10}\.", normalized)
        yield line, normalized and (
            doc["source"],
            normalized,
            previous if is_one_word_sentence else None,
        )
        previous = normalized or previous


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    counts = Counter(
        key for doc in docs for key in {key for _, key in get_keyed_lines(doc) if key}
    )
    rows_by_id = {
        row.doc_id: row for row in queries.quality_rules(spark, sample_dir).collect()
    }
    cleaned_df = quality.remove_frequent_lines(
        queries.read(spark, sample_dir, "documents")
    )
    clean_texts = dict(cleaned_df.select("doc_id", "clean_text").collect())
    assert (
        len(rows_by_id) == len(docs)
        and sum(row.n_removed_lines for row in rows_by_id.values()) > 0
    )
    for doc in docs:
        row, metrics = rows_by_id[doc["doc_id"]], plain_measures(doc["text"])
        retained_lines = [
            line for line, key in get_keyed_lines(doc) if counts[key] <= 5
        ]
        retained_ratio = sum(len(line) + 1 for line in retained_lines) / (
            len(doc["text"]) + 1
        )
        failed = metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0]
        assert row[1:8] == (*metrics, failed, not failed and retained_ratio >= 0.3)
        assert clean_texts[doc["doc_id"]] == "\n".join(retained_lines)


def test_skewed_input_is_balanced_without_shuffling_text(spark, no_broadcasts):
    docs = make_skewed_docs(spark).withColumn("source", lit("s"))
    with fixed_partitions(spark, 16):
        flags_df = quality.remove_frequent_lines(docs).select("doc_id", "depleted")
        assert_balanced_partitions(flags_df, 6_000)
    assert (
        count_shuffles_with_column(flags_df, "doc_id") == 1
        and count_shuffles_with_column(flags_df, "text") == 0
    )


def test_metrics_match_reference_on_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a\n\n \n \na\na \n<é>",
        prose(1, 9),
        prose(1, 9),
    ]
    df = table(spark, enumerate(texts)).selectExpr("*", "'mine' AS n_words")
    result = quality.compute_text_metrics(df).select(*quality.METRIC_FIELDS).collect()
    assert Counter(map(tuple, result)) == Counter(map(plain_measures, texts))


def test_lines_are_counted_per_host_and_distinct_document(spark, eager_salting):
    docs = [(n, f"{prose(n, 30)}\n\nPage  {n} of the SITE\r", "big") for n in range(4)]
    docs += [(None, "page 99 of the site\npage 1 of the site", "big"), (5, None, "big")]
    docs += [(6, "page 1 of the site", "small")] * 5 + [
        (7, "page 1 of the site\n" * 9, "small")
    ]
    docs += [(n, "hello\nhello", None) for n in range(10, 14)] + [(14, "", None)]
    df = table(spark, docs, SOURCE_DOCS_SCHEMA).selectExpr(
        "*", "1 AS line", "2 AS depleted", "3 AS host"
    )
    result = quality.remove_frequent_lines(df, max_documents=3).collect()
    expected = [(n, f"{prose(n, 30)}\n", 1, False) for n in range(4)]
    expected += [(None, "", 2, True), (5, "", 0, False), (14, "", 0, False)]
    expected += [
        (doc_id, text, 0, False) for doc_id, text, host in docs if host == "small"
    ]
    expected += [(n, "", 2, True) for n in range(10, 14)]
    actual = [
        (row.doc_id, row.clean_text, row.n_removed_lines, row.depleted)
        for row in result
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("host_size", [100, 20_000])
def test_document_frequency_threshold_is_independent_of_host_size(spark, host_size):
    frequent = prose(100_000, 30)
    rare = prose(200_000, 30)
    texts = [frequent] * 10 + [rare] * 5 + [prose(n, 4) for n in range(host_size - 15)]
    docs = table(
        spark, [(n, text, "host") for n, text in enumerate(texts)], SOURCE_DOCS_SCHEMA
    )
    changed_df = quality.remove_frequent_lines(docs).filter("clean_text != text")
    result = changed_df.select(
        "doc_id", "clean_text", "n_removed_lines", "depleted"
    ).collect()
    assert sorted(map(tuple, result)) == [(n, "", 1, True) for n in range(10)]


def test_one_word_sentence_is_removed_only_with_preceding_line(spark):
    bodies = [f"{prose(n, 30)}\n\nIndeed." for n in range(6)]
    footer = "Advertisement.\nAdvertisement\nSubscribe!\n版权所有。\nTell a friend\n\nThanks."
    docs = table(
        spark,
        [(n, f"{text}\n{footer}", "host") for n, text in enumerate(bodies)],
        SOURCE_DOCS_SCHEMA,
    )
    clean_texts = {
        row.doc_id: row.clean_text
        for row in quality.remove_frequent_lines(docs).collect()
    }
    assert clean_texts == {n: f"{text}\n" for n, text in enumerate(bodies)}
    strict_rows = quality.remove_frequent_lines(docs, chance_letters=0).collect()
    assert {row.clean_text for row in strict_rows} == {
        f"{prose(n, 30)}\n\n" for n in range(6)
    }


def test_empty_input(spark):
    metrics_df = quality.compute_text_metrics(table(spark, [], SOURCE_DOCS_SCHEMA))
    assert quality.remove_frequent_lines(metrics_df).collect() == []
