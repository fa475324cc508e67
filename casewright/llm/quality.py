"""Quality rules: per-document text metrics and per-host boilerplate line removal."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from casewright.llm.arrays import WordBatch, combine, mark_duplicates, to_utf8_bytes
from casewright.llm.batches import map_texts, build_struct_array
from casewright.llm.columns import normalize_whitespace, temp_column_name, text_or_empty
from casewright.operators.joins import count_hot_keys, join_dimension, salted_join
from casewright.operators.sizing import fits_broadcast, repartition_for_parallelism
from casewright.sources.folders import ScratchDir

METRIC_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = pa.struct(dict.fromkeys(METRIC_FIELDS, pa.int64()))


def _count_repeated_words(words: WordBatch, window: int) -> np.ndarray:
    """Count each text's words in repeated n-grams. Hash matches are verified by comparing words."""
    starts, hashes = words.windows(window)
    starts = starts[
        mark_duplicates(combine(hashes, words.owner[starts].astype(np.uint64)))
    ]
    candidates = zip(words.owner[starts].tolist(), starts.tolist())
    ngrams = [
        (text_idx, *words.items[start : start + window])
        for text_idx, start in candidates
    ]
    counts = Counter(ngrams)
    repeated_starts = starts[np.array([counts[ngram] > 1 for ngram in ngrams], bool)]
    covered = np.zeros(len(words.items), bool)
    for offset in range(window):
        covered[repeated_starts + offset] = True
    return np.bincount(words.owner[covered], minlength=len(words.bounds) - 1)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def compute_text_metrics(
    docs: DataFrame, window: int = 8, text_column: str = "text"
) -> DataFrame:
    """Add five metrics computed over each full text, overwriting columns with the same names.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in n-grams of ``window`` words that occur more than once in the text).
    Null text is treated as empty.
    """

    def compute_batch_metrics(column: pa.Array) -> pa.Array:
        texts = to_utf8_bytes(column)
        words = WordBatch(texts)
        return build_struct_array(
            _METRICS_SCHEMA,
            np.diff(words.bounds),
            [len(text.translate(None, _WHITE_SPACE).decode()) for text in texts],
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
            [_count_duplicate_lines(text) for text in texts],
            _count_repeated_words(words, window),
        )

    # Use a plain projection so Spark can prune the UDF when a downstream step reads only the text.
    metrics = map_texts(compute_batch_metrics, _METRICS_SCHEMA, text_column)
    return repartition_for_parallelism(docs).withColumns(
        {name: metrics[name] for name in METRIC_FIELDS}
    )


def _normalise_line(line: Column) -> Column:
    """Lowercase the line, replace each number with 0 and collapse whitespace."""
    return normalize_whitespace(regexp_replace(lower(line), "[0-9]+", "0"))


def _hash_lines(texts: DataFrame, chance_letters: int) -> DataFrame:
    """Return ``doc``, ``host``, ``number``, ``size`` and a ``line`` hash per non-blank line."""
    numbered_lines = transform(
        split("text", "\n"), lambda raw, n: struct(n.alias("number"), raw.alias("raw"))
    )
    non_blank_df = texts.withColumn(
        "lines", F.filter(numbered_lines, lambda x: x["raw"].rlike(r"[^ \t-\r]"))
    )
    lines_with_prev = transform(
        "lines", lambda x, n: x.withField("before", get("lines", n - 1)["raw"])
    )
    short_word_pattern = rf"^\s*(?!\.)[\p{{Lu}}\p{{Ll}}]{{0,{chance_letters}}}\.\s*$"
    context = when(col("raw").rlike(short_word_pattern), _normalise_line(col("before")))
    return non_blank_df.select("doc", "host", inline(lines_with_prev)).select(
        "doc",
        "host",
        "number",
        length("raw").alias("size"),
        xxhash64("host", _normalise_line(col("raw")), context).alias("line"),
    )


def _find_frequent_lines(lines: DataFrame, max_documents: int) -> DataFrame:
    """Return the hashes of lines found in more than ``max_documents`` documents of a host.

    Spark shuffles the distinct count by document first, so a hot line or host does not cause skew.
    """
    doc_counts = lines.groupBy("host", "line").agg(
        count_distinct("doc").alias("n_documents")
    )
    return doc_counts.filter(col("n_documents") > max_documents).select("line")


def remove_frequent_lines(
    docs: DataFrame,
    max_documents: int = 5,
    min_kept_share: float = 0.3,
    chance_letters: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Remove per-host boilerplate lines and flag documents that lose too much text.

    A line is removed if it occurs in more than ``max_documents`` documents of the same host,
    regardless of the host's size. Matching ignores case, numeric values and spacing. Blank lines
    are kept. A line of one short word and a full stop can occur in unrelated texts by chance, so
    if it has at most ``chance_letters`` letters it only matches when the preceding non-blank line
    matches too. Set ``chance_letters`` to 0 to disable this.

    All rows are kept. Adds or overwrites ``clean_text``, ``n_removed_lines``, ``kept_share`` (the
    fraction of characters retained) and ``depleted`` (``kept_share`` is below ``min_kept_share``).
    Null text is treated as empty, has nothing removed and is not flagged. Null hosts form one
    group. Rows with the same id, host and text (compared null-safely) count as one document.

    The text is shuffled only if the caller selects it and the removals are too large to broadcast.
    In that case, heavily duplicated rows are salted to avoid skew.
    """
    spark = docs.sparkSession
    text = text_or_empty(text_column)
    host_hash = xxhash64(host_column)
    doc_key = concat_ws(
        ":", col(id_column).cast("string"), F.hex(xxhash64(host_hash, text))
    )
    texts = repartition_for_parallelism(
        docs.select(doc_key.alias("doc"), host_hash.alias("host"), text.alias("text"))
    )
    key_col, removed_col, size_col, lines_col = (temp_column_name() for _ in range(4))
    with ScratchDir(spark) as scratch:
        hashed_lines = scratch.hold(_hash_lines(texts, chance_letters))
        frequent_lines = _find_frequent_lines(hashed_lines, max_documents)
        removed_lines = join_dimension(
            hashed_lines,
            scratch.hold_instead_of_shuffles(frequent_lines),
            "line",
            "semi",
        )
        removals_by_doc = removed_lines.groupBy(col("doc").alias(key_col)).agg(
            collect_set(struct("number", "size")).alias(removed_col)
        )
        removals_by_doc = ScratchDir(spark).hold_instead_of_shuffles(removals_by_doc)

    joined = docs.withColumns({key_col: doc_key, size_col: length(text) + 1})
    if fits_broadcast(removals_by_doc):
        joined = joined.join(broadcast(removals_by_doc), key_col, "left")
    else:
        hot_keys = count_hot_keys(joined, key_col)
        joined = salted_join(
            joined, removals_by_doc.hint("shuffle_hash"), key_col, "left", hot=hot_keys
        )
    joined = joined.withColumns(
        {removed_col: coalesce(removed_col, array()), lines_col: split(text, "\n")}
    )
    kept_line_numbers = array_except(
        sequence(lit(0), size(lines_col) - 1), col(removed_col)["number"]
    )
    removed_chars = aggregate(
        col(removed_col)["size"], size(removed_col), lambda acc, x: acc + x
    )
    kept_share = 1 - removed_chars / col(size_col)
    output_columns = {
        "clean_text": array_join(
            transform(kept_line_numbers, lambda n: get(lines_col, n)), "\n"
        ),
        "n_removed_lines": size(removed_col).cast("long"),
        "kept_share": kept_share,
        "depleted": kept_share < min_kept_share,
    }
    return joined.withColumns(output_columns).drop(
        key_col, removed_col, size_col, lines_col
    )
