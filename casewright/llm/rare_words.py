"""Reduce a corpus to context windows around *anchors*, the rarest words that meet a minimum count.

A phrase that contains an anchor has the same count in these excerpts as in the full corpus.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, log2

from casewright.llm.arrays import mark_run_starts
from casewright.llm.batches import lend
from casewright.llm.phrase_counts import Batches, Tokens, tokenize_batches
from casewright.operators.grouping import aggregate_by
from casewright.operators.sizing import repartition_for_parallelism
from casewright.sources.folders import ScratchDir

_COUNT_BINS_PER_DOUBLING = 64
_COLLECTED_BYTES_PER_SLOT = 16


def find_frequent_words(texts: DataFrame, min_count: int) -> DataFrame:
    """Return ``lang``, ``phrase``, ``hash`` and ``count`` for words seen ``min_count`` or more times.

    As in ``frequent_phrases``, the empty phrase holds the total word count of its language.
    """

    def count_words(batches: Batches) -> Batches:
        for tokens in tokenize_batches(batches):
            lang_word_keys = tokens.langs.astype(np.int64) << 32 | tokens.words
            _, first_indices, counts = np.unique(
                lang_word_keys, return_index=True, return_counts=True
            )
            totals = np.bincount(tokens.langs, minlength=len(tokens.lang_names))
            langs = tokens.lang_names.take(tokens.langs[first_indices])
            words = tokens.vocabulary.take(tokens.words[first_indices])
            for columns in (
                [langs, words, tokens.hashes()[first_indices].view(np.int64), counts],
                [
                    tokens.lang_names,
                    pa.repeat("", len(totals)),
                    np.zeros_like(totals),
                    totals,
                ],
            ):
                yield pa.record_batch(columns, ["lang", "phrase", "hash", "count"])

    partial_counts = repartition_for_parallelism(texts).mapInArrow(
        count_words, "lang string, phrase string, hash long, count long"
    )
    word_counts = aggregate_by(
        partial_counts, ["lang", "phrase", "hash"], count="sum(count)"
    )
    return word_counts.filter(col("count") >= min_count)


def compute_anchor_limit(word_counts: DataFrame, target_occurrences: int) -> int | None:
    """Return the count threshold at which the rarest words total about ``target_occurrences``.

    Returns None if all words would be needed. Collects a histogram of at most a few thousand bins.
    """
    log_bin = floor(log2("count") * _COUNT_BINS_PER_DOUBLING)
    bins = aggregate_by(
        word_counts.filter("phrase != ''"),
        [log_bin],
        most="max(count)",
        total="sum(count)",
    )
    bins = sorted(bins.collect())[:-1]
    cumulative_bins = zip(bins, accumulate(row.total for row in bins))
    return next(
        (
            row.most
            for row, running_total in cumulative_bins
            if running_total >= target_occurrences
        ),
        None,
    )


def _extract_context_windows(
    tokens: Tokens, mask: np.ndarray, context_size: int
) -> pa.RecordBatch:
    """Extract the words within ``context_size`` of a word selected by ``mask``.

    Windows do not cross segment boundaries. Each contiguous run of words becomes one line.
    """
    for _ in range(context_size):
        is_linked = tokens.runs_on[:-1] & (mask[:-1] | mask[1:])
        mask = mask | np.append(is_linked, False) | np.append(False, is_linked)
    indices = np.flatnonzero(mask)
    separators = pc.if_else(
        (tokens.runs_on & np.append(mask[1:], False))[indices], " ", "\n"
    )
    delimited_words = pc.binary_join_element_wise(
        tokens.vocabulary.take(tokens.words[indices]), separators, ""
    )
    lang_starts = np.flatnonzero(mark_run_starts(tokens.langs[indices]))
    texts = pc.binary_join(
        pa.ListArray.from_arrays(np.append(lang_starts, len(indices)), delimited_words),
        "",
    )
    langs = tokens.lang_names.take(tokens.langs[indices[lang_starts]])
    return pa.record_batch({"lang": langs, "text": texts})


def extract_excerpts(
    texts: DataFrame,
    anchors: DataFrame,
    context_size: int,
    filter_bytes: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Materialize ``lang`` and ``text`` with ``context_size`` words on each side of every anchor.

    The anchors are broadcast as a single-hash Bloom filter that fits in ``filter_bytes``,
    regardless of how many there are. False positives only make the excerpts longer.
    """
    n_slots = filter_bytes // _COLLECTED_BYTES_PER_SLOT + 1
    slot = expr(f"shiftrightunsigned(hash, 6) % {n_slots} AS slot")
    slot_bits = aggregate_by(
        anchors, [slot], bits="bit_or(shiftleft(1L, int(hash & 63)))"
    ).toArrow()
    bloom_filter = np.zeros(n_slots, np.uint64)
    bloom_filter[slot_bits["slot"].to_numpy()] = (
        slot_bits["bits"].to_numpy().view(np.uint64)
    )

    def extract_partition_excerpts(batches: Batches) -> Batches:
        for tokens in tokenize_batches(batches):
            hashes = tokens.hashes()
            is_anchor = (
                broadcast_filter.value[(hashes >> 6) % n_slots] >> (hashes & 63) & 1
                == 1
            )
            if is_anchor.any():
                yield _extract_context_windows(tokens, is_anchor, context_size)

    with lend(texts.sparkSession, bloom_filter) as broadcast_filter:
        return scratch.hold(
            repartition_for_parallelism(texts).mapInArrow(
                extract_partition_excerpts, "lang string, text string"
            )
        )
