"""Remove substrings that already appear in an earlier document.

1. Recompression assigns each window of words an anchor, a high-level symbol shared by identical
   windows. Anchors are shuffled, and those found in multiple documents mark candidate duplicates.
2. Only the candidate windows are shuffled next, each keyed by a signature of its symbols with
   96 bits in addition to those that select its bucket. This verifies the duplicates and identifies
   the earliest document containing each one.
3. The words of the later occurrences are removed.

Neither shuffle generates pairs. Each batch resolves its own duplicates map-side, so a passage that
makes up a third of the corpus reaches its bucket once per batch rather than once per copy. The
texts are shuffled once, to join them with their marked ranges, and hot keys in that join are salted.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, octet_length

from casewright.llm.arrays import (
    WordBatch,
    sizes_to_offsets,
    combine,
    mark_duplicates,
    merge_ranges,
    mark_run_starts,
    to_utf8_bytes,
)
from casewright.llm.batches import (
    group_by_shard,
    chunk_texts,
    map_texts,
    build_struct_array,
)
from casewright.llm.columns import text_or_empty, with_struct_fields
from casewright.llm.recompression import compute_anchors, compute_signatures
from casewright.operators.joins import count_hot_keys, salted_join
from casewright.operators.sizing import shuffle_width, repartition_for_parallelism
from casewright.sources.folders import ScratchDir

# Each shuffle bucket holds the occurrences from roughly this much input text.
_TEXT_BYTES_PER_BUCKET = 8 << 20
# A run of ``count`` consecutive windows with the same key, starting at word index ``first``.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("key_tail", "<u8"),
        ("doc", "<i8"),
        ("checksum", "<i4"),
        ("first", "<i4"),
        ("count", "<i4"),
        ("repeated", "?"),
    ]
)
# The checksum distinguishes different texts that share an id.
_TEXT_KEY_COLUMNS = ("doc", "checksum")
_PACKED_SCHEMA = "shard int, packed binary"
_RESULT_SCHEMA = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_text": pa.string(),
    }
)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def _pack_occurrences(rows: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Serialise records into one row per bucket, split by byte plane for better compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    as_bytes = rows.view(np.uint8).reshape(-1, _OCCURRENCE_DTYPE.itemsize)
    packed = [
        as_bytes.take(order[a:b], axis=0).T.tobytes()
        for a, b in pairwise(sizes_to_offsets(sizes))
    ]
    return pa.table(
        {
            "shard": pa.array(bucket_ids, pa.int32()),
            "packed": pa.array(packed, pa.binary()),
        }
    )


def _unpack_occurrences(bucket: pa.Table) -> np.ndarray:
    buffers = (
        np.frombuffer(packed, np.uint8) for packed in bucket["packed"].to_pylist()
    )
    records = [
        planes.reshape(_OCCURRENCE_DTYPE.itemsize, -1).T.ravel() for planes in buffers
    ]
    return np.concatenate(records).view(_OCCURRENCE_DTYPE)


def _decode_marked_ranges(marks: bytes | None) -> np.ndarray:
    """Decode a text's ``marks`` into ``(start, end)`` ranges of window positions."""
    return np.frombuffer(marks or b"", "<i4").reshape(-1, 2)


def _deduplicate_texts(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Drop null ids and duplicate rows from a sorted batch. Duplicate rows share their marks."""
    texts = texts.filter(texts["doc"].is_valid())
    return texts.filter(
        mark_run_starts(*(texts[name].to_numpy() for name in _TEXT_KEY_COLUMNS))
    )


def _build_occurrences(
    texts: pa.RecordBatch, text_indices: np.ndarray, **fields
) -> np.ndarray:
    rows = np.zeros(len(text_indices), _OCCURRENCE_DTYPE)
    for name in _TEXT_KEY_COLUMNS:
        rows[name] = texts[name].to_numpy()[text_indices]
    for name, values in fields.items():
        rows[name] = values
    return rows


def _build_anchor_occurrences(texts: pa.RecordBatch, window: int) -> np.ndarray:
    words = WordBatch(to_utf8_bytes(texts["text"]))
    starts, anchors = compute_anchors(words, window)
    run_starts = np.flatnonzero(mark_run_starts(anchors, words.owner[starts]))
    text_indices = words.owner[starts[run_starts]]
    first = starts[run_starts] - words.bounds[text_indices]
    count = np.diff(run_starts, append=len(starts))
    return _build_occurrences(
        texts, text_indices, key=anchors[run_starts], first=first, count=count
    )


def _build_window_occurrences(texts: pa.RecordBatch, window: int) -> np.ndarray:
    """Compute the signature of every candidate window, recompressing each marked range once."""
    passages, locations = [], []
    for text_index, (text, marks) in enumerate(
        zip(to_utf8_bytes(texts["text"]), texts["marks"].to_pylist())
    ):
        words = text.split() if marks else []
        for first, end in _decode_marked_ranges(marks).tolist():
            passages.append(b" ".join(words[first : end + window - 1]))
            locations.append((text_index, first))
    candidates = WordBatch(passages)
    starts, (key, key_tail) = compute_signatures(candidates, window)
    passage_indices = candidates.owner[starts]
    text_indices, offsets = (
        np.array(locations, np.int64).reshape(-1, 2)[passage_indices].T
    )
    first = offsets + starts - candidates.bounds[passage_indices]
    return _build_occurrences(
        texts, text_indices, key=key, key_tail=key_tail, first=first, count=1
    )


def _mark_duplicate_keys(rows: np.ndarray, mark_earliest: bool) -> np.ndarray:
    """Flag keys shared across documents in place, and return the row indices of later documents."""
    indices = np.flatnonzero(mark_duplicates(rows["key"]))
    key = rows["key"][indices]
    key_tail = rows["key_tail"][indices]
    doc = rows["doc"][indices]
    order = np.lexsort((key_tail, key))
    indices = indices[order]
    doc = doc[order]
    is_group_start = mark_run_starts(key[order], key_tail[order])
    group_ids = np.cumsum(is_group_start) - 1
    is_later = doc > np.minimum.reduceat(doc, np.flatnonzero(is_group_start))[group_ids]
    is_marked = (
        np.bincount(group_ids, is_later)[group_ids] > 0 if mark_earliest else is_later
    )
    rows["repeated"][indices[is_marked]] = True
    return indices[is_later]


def _merge_marked_windows(bucket: pa.Table) -> pa.Table:
    """Merge the marked windows of each text into ranges."""
    rows = _unpack_occurrences(bucket)
    rows = rows.take(np.lexsort((rows["checksum"], rows["doc"])))
    is_text_start = mark_run_starts(rows["doc"], rows["checksum"])
    starts = (np.cumsum(is_text_start) - 1) << 32 | rows["first"]
    starts, ends = merge_ranges(starts, starts + rows["count"])
    ranges = np.stack([starts, ends], axis=1).astype("<i4")
    marks = [
        ranges[a:b].tobytes()
        for a, b in pairwise(sizes_to_offsets(np.bincount(starts >> 32)))
    ]
    return pa.table(
        {name: rows[name][is_text_start] for name in _TEXT_KEY_COLUMNS}
        | {"marks": marks}
    )


def _shuffle_and_mark_duplicates(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], np.ndarray],
    n_buckets: int,
    mark_earliest: bool,
) -> DataFrame:
    """Shuffle occurrences by key and return the ``marks`` of each text that contains duplicates."""

    def get_text_buckets(rows: np.ndarray) -> np.ndarray:
        return (
            combine(*(rows[name].astype(np.uint64) for name in _TEXT_KEY_COLUMNS))
            % n_buckets
        )

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, map(_deduplicate_texts, batches)):
            rows = np.concatenate(
                [
                    extract_occurrences(batch[chunk])
                    for chunk in chunk_texts(batch["text"])
                ]
            )
            # Records resolved map-side no longer need a key and just pass through to the merge step.
            resolved = _mark_duplicate_keys(rows, mark_earliest)
            buckets = rows["key"] % n_buckets
            buckets[resolved] = get_text_buckets(rows.take(resolved))
            rows["key"][resolved] = rows["key_tail"][resolved] = 0
            # Bucket size is fixed, so the bits not used for bucketing suffice to distinguish keys.
            rows["key"] >>= 32
            yield from _pack_occurrences(rows, buckets).to_batches()

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        rows = _unpack_occurrences(bucket)
        _mark_duplicate_keys(rows, mark_earliest)
        rows = rows.compress(rows["repeated"])
        rows["key"] = rows["key_tail"] = 0
        return _pack_occurrences(rows, get_text_buckets(rows))

    # A record's bucket depends on its batch, so sort to keep batches deterministic on task retry.
    occurrences = texts.sortWithinPartitions(*_TEXT_KEY_COLUMNS).mapInArrow(
        emit_occurrences, _PACKED_SCHEMA
    )
    duplicates = group_by_shard(occurrences, n_buckets).applyInArrow(
        find_duplicates, _PACKED_SCHEMA
    )
    return group_by_shard(duplicates, n_buckets).applyInArrow(
        _merge_marked_windows, "doc long, checksum int, marks binary"
    )


def _remove_word_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove ranges of words from a text, along with their trailing whitespace."""
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    kept_ranges = zip([0, *word_offsets[ends]], [*word_offsets[starts], len(text)])
    return b"".join(text[start:end] for start, end in kept_ranges)


def _remove_marked_windows(texts: pa.Array, marks: pa.Array, window: int) -> pa.Array:
    results = []
    for text, text_marks in zip(to_utf8_bytes(texts), marks.to_pylist()):
        starts, ends = _decode_marked_ranges(text_marks).T
        starts, ends = merge_ranges(starts, ends + window - 1)
        kept_text = _remove_word_ranges(text, starts, ends) if len(starts) else text
        removed_ranges = list(zip(starts.tolist(), ends.tolist()))
        results.append(
            (len(text.split()), int((ends - starts).sum()), removed_ranges, kept_text)
        )
    return build_struct_array(_RESULT_SCHEMA, *zip(*results))


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, before any removal, and duplicates within one document are kept.

    Returns one row per input row: the integer id, ``n_words``, ``n_removed``, ``removed`` (ranges
    of word positions, end exclusive) and ``kept_text``. Other columns are ignored. Null text is
    treated as empty, and a text shorter than a window is unchanged. Rows with the same id are never
    deduplicated against each other, even if identical. Rows with a null id are never matched.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    texts = docs.select(
        col(id_column).cast("long").alias("doc"),
        text_or_empty(text_column).alias("text"),
    )
    checksum = F.hash("text")
    scratch = ScratchDir(docs.sparkSession)
    keyed_texts = texts.withColumn("row", concat_ws(":", "doc", checksum))
    sizes = scratch.hold(keyed_texts.select("row", octet_length("text").alias("size")))
    text_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    hot_keys = count_hot_keys(sizes, "row")
    n_buckets = max(shuffle_width(docs), text_bytes // _TEXT_BYTES_PER_BUCKET)

    extract_anchors = partial(_build_anchor_occurrences, window=window)
    candidate_marks = _shuffle_and_mark_duplicates(
        repartition_for_parallelism(texts).withColumn("checksum", checksum),
        extract_anchors,
        n_buckets,
        True,
    )
    candidate_marks = scratch.hold_instead_of_shuffles(candidate_marks)

    # Both left joins keep every text, so they reuse a single shuffle of the corpus.
    def join_marks(marks: DataFrame) -> DataFrame:
        marks = marks.select(concat_ws(":", *_TEXT_KEY_COLUMNS).alias("row"), "marks")
        joined = salted_join(
            keyed_texts, marks.hint("shuffle_hash"), "row", "left", hot=hot_keys
        )
        return joined.withColumn("checksum", checksum)

    extract_windows = partial(_build_window_occurrences, window=window)
    duplicate_marks = _shuffle_and_mark_duplicates(
        join_marks(candidate_marks), extract_windows, n_buckets, False
    )
    result = map_texts(
        partial(_remove_marked_windows, window=window),
        _RESULT_SCHEMA,
        "text",
        col("marks"),
    )
    cleaned = with_struct_fields(join_marks(duplicate_marks), result)
    return cleaned.select(col("doc").alias(id_column), *_RESULT_SCHEMA.names)
