"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Jaccard similarity cannot detect a short item in a long document, so the search measures how much of
the item's bottom-k MinHash sketch the document contains. The sketch parameters depend on item size,
so each size partition has its own index:

* The partition's largest item determines the sketch length. It exceeds the number of shingles that
  a contained item may be missing, so some sketch values must match and there are no false negatives.
* Long items have small minimum hashes. Only document hashes up to the partition's maximum sketch
  value are looked up, which is a small fraction of the document for most partitions.
* The partition's smallest item determines which documents are too short and can be skipped.
* An item shorter than a shingle becomes a single shingle, in a partition for that word count.

Candidates are then verified against the exact shingles. Documents are never shuffled.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from casewright.llm.arrays import (
    WordBatch,
    sizes_to_offsets,
    mark_run_starts,
    to_utf8_bytes,
)
from casewright.llm.batches import map_texts, broadcast_model
from casewright.llm.columns import temp_column_name, text_or_empty
from casewright.operators.sizing import (
    repartition_for_parallelism,
    with_expensive_column,
)
from casewright.sources.folders import materialize

# Minimum number of sketch values a candidate must share with an item, if the item is large enough.
_CONFIDENT_MATCH_COUNT = 3
_FILTER_BITS = 22
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]+"
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ーｰ\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tibetan}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}]\pM*"
)
_MATCHES_SCHEMA = pa.list_(
    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
)


def _tokenize_normalized(texts: pa.Array) -> WordBatch:
    """Lowercase texts and split them into words on whitespace, punctuation and symbols.

    In scripts written without spaces, each character with its combining marks is one word.
    """
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    spaced = pc.replace_substring_regex(lowered, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    return WordBatch(
        text.translate(_PUNCTUATION_TO_SPACE) for text in to_utf8_bytes(spaced)
    )


def _build_shingles(words: Sequence[bytes], length: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[offset:] for offset in range(length))))


class SizePartition(NamedTuple):
    """Sketches of items whose shingle counts are within a factor of two of each other.

    Attributes:
        values: All sketch values, sorted.
        items: The item index for each value.
        shortest_host: Minimum number of shingles a document needs to contain any of the items.
    """

    values: np.ndarray
    items: np.ndarray
    shortest_host: int

    def matches(
        self, docs: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of document and item indices, one entry per shared sketch value."""
        in_range = hashes <= self.values[-1]
        docs, hashes = docs[in_range], hashes[in_range]
        starts = np.searchsorted(self.values, hashes, "left")
        counts = np.searchsorted(self.values, hashes, "right") - starts
        indices = np.repeat(starts - sizes_to_offsets(counts)[:-1], counts) + np.arange(
            counts.sum()
        )
        return np.repeat(docs, counts), self.items[indices]


class ContainmentIndex:
    """Size-partitioned MinHash index over one block of benchmark items."""

    def __init__(self, items: pa.Table, shingle_words: int, threshold: float):
        self._threshold = Fraction(str(threshold))
        self._ids = items["item_ids"].to_pylist()
        words = _tokenize_normalized(items["text"].combine_chunks())
        self._texts = [b" ".join(words.of_text(item)) for item in range(len(items))]
        self._lengths = np.minimum(np.diff(words.bounds), shingle_words)
        self._matches_needed = np.zeros(len(items), np.int64)
        self._may_be_sketched = np.zeros(1 << _FILTER_BITS, bool)
        lengths = set(self._lengths.tolist()) - {0}
        self._classes = {
            length: self._size_classes(words, length) for length in lengths
        }

    def _size_classes(self, words: WordBatch, length: int) -> list[SizePartition]:
        """Build the size partitions for items whose shingles have ``length`` words."""
        starts, hashes = words.windows(length)
        offsets = np.searchsorted(starts, words.bounds)
        items_by_size = defaultdict(dict)
        for item in np.flatnonzero(self._lengths == length).tolist():
            shingles = np.unique(hashes[offsets[item] : offsets[item + 1]])
            items_by_size[len(shingles).bit_length()][item] = shingles
        return [self._sketch(item_shingles) for item_shingles in items_by_size.values()]

    def _overlap_needed(self, size: int) -> int:
        return math.ceil(self._threshold * size)

    def _sketch(self, item_shingles: dict[int, np.ndarray]) -> SizePartition:
        sizes = [len(shingles) for shingles in item_shingles.values()]
        sketch_length = (
            max(sizes) - self._overlap_needed(max(sizes)) + _CONFIDENT_MATCH_COUNT
        )
        for item, size in zip(item_shingles, sizes):
            self._matches_needed[item] = min(sketch_length, size) - (
                size - self._overlap_needed(size)
            )
        values = np.concatenate(
            [shingles[:sketch_length] for shingles in item_shingles.values()]
        )
        items = np.repeat(list(item_shingles), np.minimum(sizes, sketch_length))
        order = np.argsort(values)
        self._may_be_sketched[values % (1 << _FILTER_BITS)] = True
        return SizePartition(
            values[order], items[order], self._overlap_needed(min(sizes))
        )

    def candidates(self, words: WordBatch) -> Iterator[tuple[int, int]]:
        """Yield (document, item) pairs with enough sketch overlap for containment to be possible."""
        for length in self._classes:
            yield from self._candidates_by_length(words, length)

    def _candidates_by_length(
        self, words: WordBatch, length: int
    ) -> Iterator[tuple[int, int]]:
        starts, hashes = words.windows(length)
        passes_filter = self._may_be_sketched[
            (hashes % (1 << _FILTER_BITS)).astype(np.intp)
        ]
        docs = words.owner[starts[passes_filter]]
        hashes = hashes[passes_filter]
        order = np.lexsort((hashes, docs))
        distinct = order[mark_run_starts(docs[order], hashes[order])]
        docs, hashes = docs[distinct], hashes[distinct]
        sizes = np.diff(words.bounds)[docs] - length + 1
        for partition in self._classes[length]:
            is_long_enough = sizes >= partition.shortest_host
            doc, item = partition.matches(docs[is_long_enough], hashes[is_long_enough])
            pairs, match_counts = np.unique(
                doc * len(self._ids) + item, return_counts=True
            )
            doc, item = np.divmod(pairs, len(self._ids))
            is_candidate = match_counts >= self._matches_needed[item]
            yield from zip(doc[is_candidate].tolist(), item[is_candidate].tolist())

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the verified matches for each text."""
        words = _tokenize_normalized(texts)
        matches = [[] for _ in range(len(texts))]
        cache_key = None
        doc_shingles = set()
        lengths = self._lengths.tolist()
        for doc, length, item in sorted(
            (d, lengths[i], i) for d, i in self.candidates(words)
        ):
            if (doc, length) != cache_key:
                cache_key = (doc, length)
                doc_shingles = _build_shingles(words.of_text(doc), length)
            item_shingles = _build_shingles(self._texts[item].split(), length)
            if (overlap := len(item_shingles & doc_shingles)) >= self._overlap_needed(
                len(item_shingles)
            ):
                matches[doc] += [
                    (item_id, overlap / len(item_shingles))
                    for item_id in self._ids[item]
                ]
        return pa.array(matches, _MATCHES_SCHEMA)


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct item texts with their ids, in blocks sized to fit in a broadcast."""
    items = benchmark.groupBy(text_or_empty("text").alias("text")).agg(
        collect_set(struct(col("item_id").cast("long").alias("id")))["id"].alias(
            "item_ids"
        )
    )
    total_bytes = (
        items.selectExpr("sum(octet_length(text) + 8 * size(item_ids))").first()[0] or 0
    )
    n_blocks = total_bytes // block_bytes + 1
    for block in range(n_blocks):
        yield items.filter(pmod(xxhash64("text"), lit(n_blocks)) == block).toArrow()


def _build_matches_column(
    docs: DataFrame, index: ContainmentIndex, text_column: str
) -> Column:
    index_broadcast = broadcast_model(docs.sparkSession, index)
    return map_texts(
        lambda texts: index_broadcast.value.search(texts), _MATCHES_SCHEMA, text_column
    )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 32 << 20,
    text_column: str = "text",
    output_column: str = "matches",
) -> DataFrame:
    """Add a column listing the benchmark items each document contains, sorted by ``item_id``.

    An item (``item_id``, ``text``) is contained if the document has at least ``threshold`` of its
    distinct shingles, ignoring case and punctuation. Each match has the ``item_id`` and the exact
    ``containment``. A benchmark over ``block_bytes`` is split into blocks, with one pass per block.

    An item with fewer than ``shingle_words`` words is contained if they all appear consecutively.
    In scripts without spaces, such as Chinese or Thai, each character counts as a word.

    All rows are kept and evaluated independently. An existing ``output_column`` is replaced. Null or
    empty documents have no matches, and items that are null or have no words never match. Duplicate
    items are counted once, and a null ``item_id`` is preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a share above zero")
    matches_column = temp_column_name()
    result = repartition_for_parallelism(docs).withColumn(matches_column, array())
    for block, items in enumerate(_iter_item_blocks(benchmark, block_bytes)):
        # Materialize between blocks so that a task holds only one index in memory at a time.
        result = materialize(result) if block else result
        index = ContainmentIndex(items, shingle_words, threshold)
        combined_matches = concat(
            matches_column, _build_matches_column(docs, index, text_column)
        )
        result = with_expensive_column(result, matches_column, combined_matches)
    return result.withColumn(output_column, sort_array(matches_column)).drop(
        matches_column
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows for which ``find_benchmark_items`` finds a match. Other rows are unchanged."""
    matches_column = temp_column_name()
    annotated_docs = find_benchmark_items(
        docs, benchmark, output_column=matches_column, **options
    )
    return annotated_docs.filter(F.size(matches_column) == 0).drop(matches_column)
