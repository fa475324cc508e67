"""Detect and redact personally identifiable information (PII).

Email addresses, IP addresses, card numbers and international phone numbers are matched by regex.
A conditional random field (CRF) over word-shape features adds context-dependent entities such as
names, street addresses, dates of birth and secret keys.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when, xxhash64

from casewright.llm import crf
from casewright.llm.batches import map_texts, broadcast_model
from casewright.llm.columns import text_or_empty
from casewright.llm.word_shapes import N_FEATURES, WordShapes
from casewright.operators.sizing import (
    repartition_for_parallelism,
    with_expensive_column,
)

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OPENING_MARKS = "\"'“‘«[{<"
_CLOSING_MARKS = string.punctuation + "”’»"
_SPANS_SCHEMA = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learned": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII span at code points ``start:end``. ``learned`` is true for CRF, false for regex."""

    kind: str
    start: int
    end: int
    learned: bool = False


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning outwards from each ``@`` to stay linear on very long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, min_start)


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    digits = _extract_digits(number)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(number: str) -> bool:
    return 10 <= len(_extract_digits(number)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return valid regex matches, sorted by start and then kind. Different kinds may overlap."""
    spans = list(_find_emails(text))
    detectors = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def _labels_to_ranges(labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """Decode BIO labels into the first and last word index of each span."""
    span_starts = np.flatnonzero(labels % 2)
    boundaries = np.append(
        np.flatnonzero((labels == 0) | (labels % 2 == 1)), len(labels)
    )
    return zip(
        span_starts.tolist(),
        (boundaries[np.searchsorted(boundaries, span_starts, "right")] - 1).tolist(),
    )


class Tagger(NamedTuple):
    """A trained BIO tagger. Label 0 is O; ``2k + 1`` is B and ``2k + 2`` is I for kind ``k``."""

    kinds: tuple[str, ...]
    model: crf.Crf

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's Viterbi-decoded spans, trimming enclosing quotes and punctuation."""
        words = WordShapes(texts)
        spans_by_text = [[] for _ in texts]
        labels = crf.viterbi(
            words.scores(self.model.weights), words.bounds, self.model.transitions
        )
        for first, last in _labels_to_ranges(labels):
            text_idx = words.owner[first]
            start = int(words.starts[first])
            end = int(words.ends[last])
            start = end - len(texts[text_idx][start:end].lstrip(_OPENING_MARKS))
            end = start + len(texts[text_idx][start:end].rstrip(_CLOSING_MARKS))
            if start < end:
                spans_by_text[text_idx].append(
                    Span(self.kinds[labels[first] // 2], start, end, True)
                )
        return spans_by_text

    def find(self, column: pa.Array) -> Iterator[tuple[str, list[Span]]]:
        """Yield each text with all its regex spans and the CRF spans that do not overlap them."""
        texts = column.to_pylist()
        may_match = pc.match_substring_regex(column, "[0-9@]").to_pylist()
        for text, crf_spans, is_candidate in zip(texts, self.tag(texts), may_match):
            regex_spans = find_pattern_spans(text) if is_candidate else []
            starts = [span.start for span in regex_spans]
            max_ends = [0, *accumulate((span.end for span in regex_spans), max)]
            extra_spans = [
                span
                for span in crf_spans
                if max_ends[bisect_left(starts, span.end)] <= span.start
            ]
            yield text, sorted(regex_spans + extra_spans, key=lambda span: span.start)


def _spans_to_labels(
    words: WordShapes, spans: Sequence[list], kinds: Sequence[str]
) -> np.ndarray:
    labels = np.zeros(len(words.owner), np.intp)
    text_bounds = np.searchsorted(words.owner, np.arange(len(spans) + 1))
    for low, high, text_spans in zip(text_bounds, text_bounds[1:], spans):
        starts = words.starts[low:high]
        ends = words.ends[low:high]
        for kind, start, end in text_spans:
            covered = np.flatnonzero((ends > start) & (starts < end))
            labels[low + covered] = 2 * kinds.index(kind) + 2
            labels[low + covered[:1]] -= 1
    # A span interrupted by a line break or another span restarts with a B label.
    prev_labels = np.roll(labels, 1)
    prev_labels[words.bounds[:-1]] = 0
    return labels - (
        (labels > 0) & (labels % 2 == 0) & ((prev_labels + 1) // 2 != labels // 2)
    )


def train_tagger(
    labelled_df: DataFrame,
    max_rows: int = 5_000,
    max_row_chars: int = 2_000,
    epochs: int = 6,
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Training uses a hash-based sample of at most ``max_rows`` rows and skips rows longer than
    ``max_row_chars`` characters, so label sentences or paragraphs. Null ``spans`` are treated as
    empty. If the input has no spans, the tagger returns only regex matches.
    """
    training_df = labelled_df.select(text_or_empty("text").alias("text"), "spans")
    training_df = training_df.filter(length("text") <= max_row_chars).orderBy(
        xxhash64("text", "spans")
    )
    sample = training_df.take(max_rows)
    spans = [[(s.kind, s.start, s.end) for s in row.spans or () if s] for row in sample]
    spans = [[span for span in text_spans if None not in span] for text_spans in spans]
    kinds = tuple(sorted({kind for text_spans in spans for kind, _, _ in text_spans}))
    words = WordShapes([row.text for row in sample])
    n_labels = 2 * len(kinds) + 1
    prev_label, label = np.indices((n_labels + 1, n_labels))
    allowed_transitions = (
        (label == 0)
        | (label % 2 == 1)
        | (prev_label == label)
        | (prev_label == label - 1)
    )
    labels = _spans_to_labels(words, spans, kinds)
    model = crf.fit(
        words.features(), labels, words.bounds, N_FEATURES, allowed_transitions, epochs
    )
    return Tagger(kinds, model)


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"<{span.kind.upper()}>"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])


def find_personal_data(
    docs: DataFrame,
    tagger: Tagger,
    text_column: str = "text",
    output_column: str = "spans",
) -> DataFrame:
    """Add a column of the PII ``Span`` records found in each full text, sorted by start.

    All rows are kept and processed independently; an existing ``output_column`` is overwritten.
    Null or empty text has no spans, and span length is unlimited. Regex spans are always kept and
    take precedence over overlapping CRF spans.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in broadcast_tagger.value.find(texts)], _SPANS_SCHEMA
        )

    return with_expensive_column(
        repartition_for_parallelism(docs),
        output_column,
        map_texts(find_spans, _SPANS_SCHEMA, text_column),
    )


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, text_column: str = "text"
) -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with placeholders such as ``<EMAIL>``.

    Overlapping spans merge into the first span's placeholder. All other text is unchanged, and
    null text stays null.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_spans(*result) for result in broadcast_tagger.value.find(texts)],
            pa.string(),
        )

    redacted = map_texts(redact, pa.string(), text_column)
    return repartition_for_parallelism(docs).withColumn(
        text_column, when(col(text_column).isNotNull(), redacted)
    )
