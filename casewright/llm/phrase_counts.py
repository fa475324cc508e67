"""Exact counts of all frequent phrases in a corpus, without shuffling the text of rare phrases.

1. Phrases are counted in hash buckets. A bucket's count is an upper bound for every phrase in it,
   so only phrases in heavy buckets can be frequent (Park, Chen and Yu, 1995).
2. A phrase is a candidate if its bucket is heavy and, by the Apriori rule, its two subphrases that
   are one word shorter also pass. Neither test can prune a frequent phrase.
3. The candidates are broadcast as a double-array trie. A cursor at every word advances level by
   level, visits to accepting states are counted, and the counts are summed per shard.

Heavy buckets and candidates grow with the corpus, so both are broadcast in size-limited blocks,
with one pass over the texts per block.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from casewright.frames import union_by_name
from casewright.llm.arrays import sizes_to_offsets, combine
from casewright.llm.batches import group_by_shard, chunk_texts, lend
from casewright.llm.double_array import ROOT, DoubleArrayTrie
from casewright.llm.spans import ByteSpans, concat_text_bytes
from casewright.operators.sizing import shuffle_width, repartition_for_parallelism
from casewright.sources.folders import ScratchDir

Batches = Iterator[pa.RecordBatch]

BLOCK_BYTES = 48 << 20

_WORD_BYTE, _SPACE, _BREAK = range(3)
_BYTE_CLASS_TABLE = np.full(256, _WORD_BYTE, np.uint8)
_BYTE_CLASS_TABLE[list(b" \t")] = _SPACE
_BYTE_CLASS_TABLE[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK

_CHUNK_BYTES = 4 << 20
# Counts are summed in shards of 2**22 buckets, roughly one shard per _TEXT_BYTES_PER_SHARD of text.
_SHARD_BITS = 22
_TEXT_BYTES_PER_SHARD = 4 << 20
_FILTER_BITS = 25
_TRIE_BYTES_PER_PHRASE = 32
_PHRASE_SCHEMA = "lang string, phrase string"


def _hashes(values: pa.Array) -> np.ndarray:
    data, bounds = concat_text_bytes(values)
    return ByteSpans(data, bounds[:-1], bounds[1:]).hashes()


class Tokens:
    """The lowercased words of a batch of ``lang`` and ``text`` rows, as one flat sequence.

    Attributes:
        words, langs: For each position, an index into ``vocabulary`` and one into ``lang_names``.
        runs_on: Whether the next word follows without a phrase boundary in between.
    """

    def __init__(self, batch: pa.RecordBatch):
        data, bounds = concat_text_bytes(pc.ascii_lower(batch["text"]), b"\n")
        byte_classes = _BYTE_CLASS_TABLE.take(data)
        in_word = byte_classes == _WORD_BYTE
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        buffers = (
            None,
            pa.py_buffer(sizes_to_offsets(ends - starts)),
            pa.py_buffer(data[in_word]),
        )
        words = pa.Array.from_buffers(
            pa.large_string(), len(starts), buffers
        ).dictionary_encode()
        langs = batch["lang"].dictionary_encode()
        self.vocabulary = words.dictionary.cast(pa.string())
        self.words = words.indices.to_numpy()
        self.lang_names = langs.dictionary
        self.langs = np.repeat(
            langs.indices.to_numpy(), np.diff(np.searchsorted(starts, bounds))
        )
        is_continuation = np.ones(len(starts) + 1, bool)
        is_continuation[
            np.searchsorted(starts, np.flatnonzero(byte_classes == _BREAK))
        ] = False
        self.runs_on = is_continuation[1:]

    def hashes(self) -> np.ndarray:
        """Return a hash of the language and word at each position."""
        return combine(
            _hashes(self.lang_names)[self.langs], _hashes(self.vocabulary)[self.words]
        )

    def _numbers(self, starts: np.ndarray, length: int) -> list[np.ndarray]:
        return [self.langs[starts], *(self.words[starts + i] for i in range(length))]

    def one_of_each(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the index in ``starts`` of the first occurrence of each ``length``-word phrase."""
        key_columns = {
            str(i): column for i, column in enumerate(self._numbers(starts, length))
        }
        groups = pa.table(key_columns | {"n": np.arange(len(starts))}).group_by(
            list(key_columns), False
        )
        return groups.aggregate([("n", "min")])["n_min"].to_numpy()

    def spelled(self, starts: np.ndarray, length: int) -> pa.Array:
        """Serialize each phrase and its language, separated by a tab. Phrases never contain tabs."""
        langs, *words = self._numbers(starts, length)
        phrases = pc.binary_join_element_wise(*map(self.vocabulary.take, words), " ")
        return pc.binary_join_element_wise(phrases, self.lang_names.take(langs), "\t")


def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Tokens]:
    for batch in batches:
        yield from (
            Tokens(batch[rows]) for rows in chunk_texts(batch["text"], _CHUNK_BYTES)
        )


class _IncrementalPhraseHasher:
    """Hashes the phrases at ``starts``, which begin empty and are extended one word at a time."""

    def __init__(self, tokens: Tokens, n_shards: int):
        self._runs_on = tokens.runs_on
        self._n_buckets = n_shards << _SHARD_BITS
        self._word_hashes = _hashes(tokens.vocabulary)[tokens.words]
        self._hashes = _hashes(tokens.lang_names)[tokens.langs]
        self.starts = np.arange(len(tokens.words))
        self._length = 0

    def keep(self, wanted: np.ndarray) -> None:
        self.starts, self._hashes = self.starts.compress(wanted), self._hashes.compress(
            wanted
        )

    def grow(self) -> np.ndarray:
        """Extend the phrases by one word, dropping those at a boundary, and return their buckets."""
        if self._length:
            self.keep(self._runs_on[self.starts + self._length - 1])
        self._hashes = combine(
            self._hashes, self._word_hashes[self.starts + self._length]
        )
        self._length += 1
        return (self._hashes % self._n_buckets).view(np.int64)


def _build_shard_batch(shards: np.ndarray, packed: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({"shard": shards.astype(np.int32), "packed": packed})


def _find_heavy_buckets(
    texts: DataFrame, n_shards: int, min_count: int, max_words: int
) -> DataFrame:
    """Return every ``bucket`` with at least ``min_count`` phrase occurrences."""

    def count_buckets(batches: Batches) -> Batches:
        for tokens in tokenize_batches(batches):
            hasher = _IncrementalPhraseHasher(tokens, n_shards)
            phrase_buckets = np.concatenate([hasher.grow() for _ in range(max_words)])
            buckets, counts = np.unique(phrase_buckets, return_counts=True)
            shards, sizes = np.unique(buckets >> _SHARD_BITS, return_counts=True)
            records = counts << _SHARD_BITS | buckets & ((1 << _SHARD_BITS) - 1)
            # Transpose into byte planes so the sorted buckets and small counts compress well.
            as_bytes = records.astype("<i8").view(np.uint8).reshape(-1, 8)
            packed = [
                as_bytes[start:end].T.tobytes()
                for start, end in pairwise(sizes_to_offsets(sizes))
            ]
            yield _build_shard_batch(shards, pa.array(packed, pa.binary()))

    def sum_bucket_counts(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        totals = np.zeros(1 << _SHARD_BITS, np.int64)
        for packed in (
            packed for batch in batches for packed in batch["packed"].to_pylist()
        ):
            records = (
                np.frombuffer(packed, np.uint8).reshape(8, -1).T.ravel().view("<i8")
            )
            np.add.at(totals, records & (len(totals) - 1), records >> _SHARD_BITS)
        heavy_buckets = np.flatnonzero(totals >= min_count)
        yield pa.record_batch({"bucket": key[0].as_py() << _SHARD_BITS | heavy_buckets})

    partial_counts = texts.mapInArrow(count_buckets, "shard int, packed binary")
    return group_by_shard(partial_counts, n_shards).applyInArrow(
        sum_bucket_counts, "bucket long"
    )


def _split_into_blocks(
    df: DataFrame, row_bytes: str, key: str, block_bytes: int
) -> list[DataFrame]:
    """Partition a materialized table into blocks of about ``block_bytes``, by a uniform ``key``."""
    n_blocks = (
        df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] // block_bytes + 1
    )
    return [
        df.filter(f"pmod({key}, {n_blocks}) = {index}") for index in range(n_blocks)
    ]


class _BucketBlock:
    """The heavy buckets for which ``bucket % n_blocks == number``."""

    def __init__(self, heavy_buckets: pa.Table, number: int, n_blocks: int):
        self._heavy = np.sort(heavy_buckets["bucket"].to_numpy() // n_blocks)
        self._number, self._n_blocks = number, n_blocks

    def _found(
        self, batches: Batches, n_shards: int, max_words: int
    ) -> Iterator[pa.Table]:
        """Yield the candidates in this block, assuming any bucket in another block may be heavy."""
        filter_mask = (1 << _FILTER_BITS) - 1
        prefilter = np.zeros(filter_mask + 1, bool)
        prefilter[self._heavy & filter_mask] = True
        for tokens in tokenize_batches(batches):
            hasher = _IncrementalPhraseHasher(tokens, n_shards)
            candidates = []
            for length in range(1, max_words + 1):
                buckets, blocks = np.divmod(hasher.grow(), self._n_blocks)
                in_block = blocks == self._number
                passes_filter = prefilter[buckets & filter_mask]
                indices = np.flatnonzero(in_block & passes_filter)
                indices = indices[tokens.one_of_each(hasher.starts[indices], length)]
                insertion_points = np.searchsorted(self._heavy, buckets[indices])
                heavy_indices = indices[
                    self._heavy.take(insertion_points, mode="clip") == buckets[indices]
                ]
                serialized = tokens.spelled(hasher.starts[heavy_indices], length)
                candidates.append(
                    pa.table({"bucket": buckets[heavy_indices], "spelled": serialized})
                )
                hasher.keep(passes_filter | ~in_block)
                hasher.keep(np.diff(hasher.starts, append=-1) == 1)
            yield pa.concat_tables(candidates)

    def nominate(
        self, batches: Batches, n_shards: int, max_words: int, n_partitions: int
    ) -> Batches:
        """Yield a task's distinct candidates, partitioned by bucket so duplicates are co-located."""
        candidates = pa.schema(
            {"bucket": pa.int64(), "spelled": pa.string()}
        ).empty_table()
        for new_candidates in self._found(batches, n_shards, max_words):
            combined = pa.concat_tables([candidates, new_candidates])
            candidates = combined.group_by(
                combined.column_names, use_threads=False
            ).aggregate([])
        partition_ids = candidates["bucket"].to_numpy() % n_partitions
        unique_ids, sizes = np.unique(partition_ids, return_counts=True)
        sorted_phrases = (
            candidates["spelled"].take(np.argsort(partition_ids)).combine_chunks()
        )
        yield _build_shard_batch(
            unique_ids,
            pa.ListArray.from_arrays(sizes_to_offsets(sizes), sorted_phrases),
        )


def _deduplicate_candidates(batches: Batches) -> Batches:
    candidates = pa.array([], pa.string())
    for batch in batches:
        candidates = pa.chunked_array([candidates, batch["packed"].flatten()]).unique()
    parts = pc.split_pattern(candidates, "\t", max_splits=1)
    yield pa.record_batch(
        {"lang": pc.list_element(parts, 1), "phrase": pc.list_element(parts, 0)}
    )


class _CandidateBlock:
    """A trie of candidates, keyed by language followed by the words of the phrase."""

    def __init__(self, candidates: pa.Table, n_shards: int):
        langs, phrases = (
            candidates[name].combine_chunks() for name in ("lang", "phrase")
        )
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(phrases, ""), None, phrases)
        )
        symbols = pa.concat_arrays([langs, word_lists.flatten()]).dictionary_encode()
        lang_symbols, word_symbols = np.split(symbols.indices.to_numpy(), [len(langs)])
        n_words = word_lists.value_lengths().fill_null(0).to_numpy()
        keys = np.insert(word_symbols, sizes_to_offsets(n_words)[:-1], lang_symbols)
        self._alphabet = symbols.dictionary
        self._trie = DoubleArrayTrie(
            keys, sizes_to_offsets(n_words + 1), len(self._alphabet)
        )
        self._candidates = candidates
        self._shard_size = len(candidates) // n_shards + 1

    def _symbols(self, values: pa.Array) -> np.ndarray:
        return pc.index_in(values, self._alphabet).fill_null(-1).to_numpy()

    def _visits(self, tokens: Tokens) -> Iterator[np.ndarray]:
        """Yield the trie states the cursors reach after the language and after each word."""
        words = self._symbols(tokens.vocabulary)
        langs = self._symbols(tokens.lang_names)
        words = words[tokens.words]
        langs = langs[tokens.langs]
        positions, states = self._trie.advance(np.full(len(words), ROOT), langs)
        yield states
        while len(positions):
            matched, states = self._trie.advance(states, words[positions])
            yield states
            positions = positions[matched]
            has_next = tokens.runs_on[positions]
            positions = positions.compress(has_next) + 1
            states = states.compress(has_next)

    def count(self, batches: Batches) -> Batches:
        """Count each candidate in a task's texts and yield the count vector split into shards."""
        visits = np.zeros(self._trie.n_states, np.int64)
        for tokens in tokenize_batches(batches):
            visits += np.bincount(
                np.concatenate(list(self._visits(tokens))), minlength=len(visits)
            )
        counts = visits[self._trie.accepting]
        bounds = np.append(np.arange(0, len(counts), self._shard_size), len(counts))
        yield _build_shard_batch(
            np.arange(len(bounds) - 1), pa.ListArray.from_arrays(bounds, counts)
        )

    def frequent(self, shard: int, batches: Batches, min_count: int) -> Batches:
        """Sum a shard's counts across tasks and yield the candidates that reach ``min_count``."""
        candidates = self._candidates.slice(shard * self._shard_size, self._shard_size)
        vectors = (batch["packed"].flatten().to_numpy() for batch in batches)
        totals = sum(
            counts.reshape(-1, len(candidates)).sum(axis=0) for counts in vectors
        )
        with_counts = candidates.append_column("count", pa.array(totals))
        yield from with_counts.filter(totals >= min_count).to_batches()


def _candidates(
    texts: DataFrame,
    min_count: int,
    max_words: int,
    block_bytes: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return a superset of the frequent phrases, plus the empty phrase for each language in it."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = shuffle_width(texts)
    n_shards = max(n_partitions, text_bytes // _TEXT_BYTES_PER_SHARD)
    heavy_buckets = _find_heavy_buckets(
        repartition_for_parallelism(texts), n_shards, min_count, max_words
    )
    blocks = _split_into_blocks(
        scratch.hold_instead_of_shuffles(heavy_buckets), "8", "bucket", block_bytes
    )

    def find_block_candidates(number: int) -> DataFrame:
        block = _BucketBlock(blocks[number].toArrow(), number, len(blocks))
        with lend(texts.sparkSession, block) as broadcast_block:
            task_candidates = repartition_for_parallelism(texts).mapInArrow(
                lambda batches: broadcast_block.value.nominate(
                    batches, n_shards, max_words, n_partitions
                ),
                "shard int, packed array<string>",
            )
            deduplicated = group_by_shard(task_candidates, n_partitions).applyInArrow(
                _deduplicate_candidates, _PHRASE_SCHEMA
            )
            return scratch.hold_instead_of_shuffles(deduplicated)

    phrases = union_by_name(
        [find_block_candidates(number) for number in range(len(blocks))]
    )
    return phrases.union(
        scratch.hold(phrases.selectExpr("lang", "'' AS phrase").distinct())
    )


def frequent_phrases(
    texts: DataFrame, min_count: int, max_words: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each ``lang`` and ``phrase`` of up to ``max_words`` whose ``count`` reaches ``min_count``.

    ``texts`` must have non-null ``lang`` and ``text`` columns. ASCII letters are lowercased, words
    are split on spaces and tabs, and no phrase crosses a line break or any of ``.,;:!?``.
    Overlapping occurrences are all counted. The empty phrase holds its language's total word count.

    Args:
        block_bytes: Approximate size to collect and broadcast at a time. Does not affect the result.
    """
    spark = texts.sparkSession
    n_partitions = shuffle_width(texts)
    results_dir = ScratchDir(spark)

    def count_block(block: DataFrame) -> DataFrame:
        def sum_shard_counts(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            return broadcast_block.value.frequent(key[0].as_py(), batches, min_count)

        with lend(
            spark, _CandidateBlock(block.toArrow(), n_partitions)
        ) as broadcast_block:
            partial_counts = repartition_for_parallelism(texts).mapInArrow(
                lambda batches: broadcast_block.value.count(batches),
                "shard int, packed array<long>",
            )
            totals = group_by_shard(partial_counts, n_partitions).applyInArrow(
                sum_shard_counts, f"{_PHRASE_SCHEMA}, count long"
            )
            return results_dir.hold_instead_of_shuffles(totals)

    with ScratchDir(spark) as scratch:
        candidates = _candidates(texts, min_count, max_words, block_bytes, scratch)
        row_bytes = f"octet_length(lang || phrase) + {_TRIE_BYTES_PER_PHRASE}"
        blocks = _split_into_blocks(
            candidates, row_bytes, "xxhash64(lang, phrase)", block_bytes
        )
        return union_by_name([count_block(block) for block in blocks])
