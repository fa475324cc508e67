"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casewright.llm import crf, pii, queries
from casewright.llm.pii_examples import (
    generate_labelled_lines,
    create_synthetic_training_df,
)
from casewright.llm.word_shapes import CUE_WORDS
from tests.llm.marked_sentences import ANNOTATED_SENTENCES
from tests.llm.support import EDGE_CASE_TEXTS, prose, read_table_rows, table

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        doubled = [
            d * (1 + n % 2) for n, d in enumerate(reversed(extract_digits(value)))
        ]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda x: 14 <= len(extract_digits(x)) <= 19 and is_luhn_valid(x),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda x: 10 <= len(extract_digits(x)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(create_synthetic_training_df(spark))


fragments = [
    "a",
    "_",
    "@",
    "@b.c",
    ".",
    " ",
    "-",
    "+1",
    "(",
    "0",
    "0000",
    "256",
    "1.2.",
    "é😀",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(fragments), max_size=30).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert [span[:3] for span in pii.find_pattern_spans(text)] == reference_spans(text)


def test_viterbi_and_forward_backward_match_brute_force(monkeypatch):
    monkeypatch.setattr(crf, "_SEQUENCES_PER_DECODING", 3)
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 7, 8, 12])
    emissions = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(4, 3))
    transitions[0, 2] = transitions[-1, 2] = -np.inf
    best_tags = []
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((4, 3))
    for start, end in zip(bounds, bounds[1:]):
        paths, tokens = list(product(range(3), repeat=end - start)), np.arange(
            start, end
        )
        weights = np.exp(
            [
                (emissions[tokens, p] + transitions[(-1, *p[:-1]), p]).sum()
                for p in paths
            ]
        )
        best_tags += paths[weights.argmax()]
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[tokens, path] += probability
            np.add.at(transition_counts, ((-1, *path[:-1]), path), probability)
    assert crf.viterbi(emissions, bounds, transitions).tolist() == best_tags
    result = crf.forward_backward(emissions, bounds, transitions)
    assert np.allclose(result[0], marginals) and np.allclose(
        result[1], transition_counts
    )


def test_held_out_lines_are_tagged(tagger):
    lines = list(generate_labelled_lines(1_000, seed=1))
    expected = {
        (n, *span.values()) for n, line in enumerate(lines) for span in line["spans"]
    }
    tagged = tagger.tag([line["text"] for line in lines])
    predicted = {(n, *span[:3]) for n, spans in enumerate(tagged) for span in spans}
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_tags_handwritten_sentences_with_out_of_vocabulary_names(tagger):
    expected = {
        (s, span) for s in ANNOTATED_SENTENCES for span in re.findall(r"\[(.*?)]", s)
    }
    assert not {span.split()[0].lower() for _, span in expected} & set(
        CUE_WORDS["given_name"].split()
    )
    texts = [re.sub(r"[][]", "", sentence) for sentence in ANNOTATED_SENTENCES]
    tagged = zip(ANNOTATED_SENTENCES, texts, tagger.tag(texts))
    predicted = {
        (s, text[span.start : span.end]) for s, text, spans in tagged for span in spans
    }
    precision, recall = (
        len(predicted & expected) / len(spans) for spans in (predicted, expected)
    )
    assert precision >= 0.8 and recall >= 0.8, (
        predicted - expected,
        expected - predicted,
    )


@pytest.mark.parametrize("n_numbers", [1, 2, 3, 8, 200])
def test_consecutive_phone_numbers_are_tagged_as_one_span(tagger, n_numbers):
    numbers = " ".join(["01 23 45 67 89"] * n_numbers)
    assert tagger.tag([f"phone {numbers}"]) == [[("phone", 6, 6 + len(numbers), True)]]


def test_sample_documents_match_reference_spans(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc in read_table_rows(sample_dir, "documents"):
        row, spans = rows_by_id.pop(doc["doc_id"]), reference_spans(doc["text"])
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(s[0] == kind for s in spans) for kind in pii.PATTERN_KINDS
        ]
        assert set(serialized) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]", doc["text"])
    assert not rows_by_id


def test_redacts_pii_and_handles_edge_case_rows(spark, tagger):
    expected = {
        "😀 Please ask Mrs. Quillon about it.": "😀 Please ask Mrs. <NAME> about it.",
        "It went to 12 Larkspur Road today.": "It went to <ADDRESS> today.",
        "Born 1980-02-03, hired 2011-04-05.": "Born <BIRTH_DATE>, hired 2011-04-05.",
        'set api_key="9f8e7d6c5b4a39281706f5e4d3c2b1a0"': 'set api_key="<SECRET>"',
        "Write to a@b.org or +1 (555) 010-0199.": "Write to <EMAIL> or <PHONE>.",
        "Priya Raman wrote in.": "<NAME> wrote in.",
        "Contact Customer Support today.": "Contact Customer Support today.",
        "Both: 1.2.3.4@b.org": "Both: <EMAIL>",
        "The General Public License, version 3.": "The General Public License, version 3.",
        prose(1, 20_000) + " 078-05-1120": prose(1, 20_000) + " <ID_NUMBER>",
    }
    repetitive_texts = [
        "1" * 50_000 + ".1.1.1",
        "a" * 200_000 + "@",
        "Buy " * 500,
        "BUY NOW! " * 500,
    ]
    expected |= {text: text for text in [*EDGE_CASE_TEXTS, *repetitive_texts]}
    docs = table(spark, [(None, text) for text in expected] * 2).selectExpr(
        "*", "text AS spans"
    )
    redacted = pii.redact_personal_data(docs, tagger).collect()
    assert len(redacted) == 2 * len(expected)
    assert [row.text[-80:] for row in redacted if row.text != expected[row.spans]] == []
    for row in pii.find_personal_data(docs, tagger).collect():
        assert bool(row.spans) == (expected[row.text] != row.text)


def test_handles_custom_labels_and_empty_input(spark):
    rows = [(f"{prose(n, 3)} AB/{n:04} {prose(-n, 2)}",) for n in range(60)]
    rows = [
        (text, [("badge", text.index("AB/"), text.index("AB/") + 7)])
        for (text,) in rows
    ]
    rows += [(None, None), ("plain words", [None, (None, 0, 5)])]
    tagger = pii.train_tagger(table(spark, rows, LABELLED_SCHEMA))
    assert tagger.tag(["see XY/1234 here", ""]) == [[("badge", 4, 11, True)], []]
    untrained = pii.train_tagger(table(spark, [], LABELLED_SCHEMA))
    result = pii.find_personal_data(
        table(spark, [(1, "Dr. Who, a@b.c")]), untrained
    ).first()
    assert list(map(tuple, result.spans)) == [("email", 9, 14, False)]
    assert pii.find_personal_data(table(spark, []), tagger).collect() == []
    assert tagger.tag([""]) == [[]]
