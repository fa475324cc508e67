"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Each split of a phrase into a prefix and a suffix is scored by the ratio of the phrase's observed
frequency to the frequency expected from the two parts. The phrase gets its lowest split score.

A phrase is never more frequent than any of its parts, so its score is at most ``1000 * n / f``,
where ``f`` is the count of its first or last word. Top-scoring phrases therefore start and end with
rare words. A large corpus is first mined around its rarest words (the anchors), and the anchor set
grows only until this bound rules out all other phrases. This keeps most frequent phrases out of
the tries.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit

from casewright.frames import union_by_name
from casewright.llm import rare_words
from casewright.llm.columns import text_or_empty
from casewright.llm.phrase_counts import BLOCK_BYTES, frequent_phrases
from casewright.operators.grouping import aggregate_by, top_per_large_group
from casewright.operators.joins import join_dimension, narrow
from casewright.operators.sizing import estimate_source_bytes
from casewright.sources.folders import ScratchDir

_RANKING_ORDER = "score DESC, a DESC, phrase"
_FILE_BYTES_PER_EXCERPT = 32
_ANCHOR_GROWTH = 8
_PHRASE_PARTS_SQL = """
    transform(sequence(1, n_words - 1), k -> substring_index(phrase, ' ', k))
    || transform(sequence(1, n_words - 1), k -> substring_index(phrase, ' ', k - n_words))
"""
_WEAKEST_SPLIT_SQL = """
    array_min(transform(slice(f, 1, size(f) div 2), (l, k) -> struct(
        (decimal_a * n * 1000) div (CAST(l AS decimal(19)) * f[size(f) div 2 + k]) AS score,
        k AS k, l AS l, f[size(f) div 2 + k] AS r)))
"""


def _with_part_counts(counts: DataFrame) -> DataFrame:
    """Explode each phrase into one row per ``part`` (prefixes, then suffixes) with its count ``f``.

    Every part of a frequent phrase is itself frequent, so the join to ``counts`` always matches.
    """
    totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    phrases = counts.filter("contains(phrase, ' ')").selectExpr(
        "lang", "phrase", "count AS a", "size(split(phrase, ' ')) AS n_words"
    )

    def explode_parts(df: DataFrame) -> DataFrame:
        parts = df.selectExpr("*", f"posexplode({_PHRASE_PARTS_SQL}) AS (place, part)")
        return parts.withColumn("key", concat_ws("\t", "part", "lang"))

    counts_by_key = counts.select(concat_ws("\t", "phrase", "lang"), "count").toDF(
        "key", "f"
    )
    parts = explode_parts(join_dimension(phrases, totals, "lang", salt_by=["phrase"]))
    return join_dimension(
        parts, counts_by_key, "key", salt_by=["phrase"], history=explode_parts(phrases)
    )


def _score_phrases(parts: DataFrame, absorbed_percent: int) -> DataFrame:
    """Score each phrase by its weakest split, dropping phrases absorbed by a longer one.

    A single aggregation collects both a phrase's part counts and the rows marking it as absorbed.
    """
    absorb_condition = f"100 * a >= {int(absorbed_percent)} * f AND contains(part, ' ')"
    exploded = parts.withColumn(
        "about",
        expr(f"explode(if({absorb_condition}, array(phrase, part), array(phrase)))"),
    )
    phrases = aggregate_by(
        exploded,
        ["lang", "n", "about"],
        is_absorbed="bool_or(about != phrase)",
        a="max(a)",
        f="sort_array(collect_list(struct(place, f)) FILTER (WHERE about = phrase)).f",
    )
    return (
        phrases.filter("NOT is_absorbed")
        .withColumn("decimal_a", col("a").cast("decimal(19)"))
        .selectExpr(
            "lang", "about AS phrase", "a", "n", f"inline(array({_WEAKEST_SPLIT_SQL}))"
        )
    )


def _rank_phrases(scored: DataFrame, top: int) -> DataFrame:
    ranked = top_per_large_group(scored, ["lang"], _RANKING_ORDER, top, "phrase")
    return ranked.selectExpr(
        "lang", "bigint(place) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _mine_rarest_first(
    texts: DataFrame,
    min_count: int,
    max_words: int,
    absorbed_percent: int,
    top: int,
    block_bytes: int,
    n_excerpts: int,
) -> Iterator[DataFrame]:
    """Mine more excerpts each iteration, yielding the language rankings that have become final.

    Only a phrase with anchors at both ends can exceed the score bound. Its parts and the longer
    phrases containing it also include an anchor, so their counts from the excerpts are exact.
    """
    spark = texts.sparkSession
    results_dir = ScratchDir(spark)
    with ScratchDir(spark) as scratch:
        words = scratch.hold_instead_of_shuffles(
            rare_words.find_frequent_words(texts, min_count)
        )
        while anchor_limit := rare_words.compute_anchor_limit(words, n_excerpts):
            anchors = words.filter(f"phrase != '' AND count <= {anchor_limit}")
            with ScratchDir(spark) as temp_dir:
                excerpts = rare_words.extract_excerpts(
                    texts, anchors, max_words - 1, block_bytes, temp_dir
                )
                counts = frequent_phrases(excerpts, min_count, max_words, block_bytes)
            counts = counts.filter("contains(phrase, ' ')").unionByName(
                words.drop("hash")
            )
            scored = _score_phrases(_with_part_counts(counts), absorbed_percent)
            score_bound = f"(CAST(n AS decimal(19)) * 1000) div {anchor_limit + 1}"
            confirmed = results_dir.hold(
                _rank_phrases(scored.filter(f"score > {score_bound}"), top)
            )
            completed_langs = confirmed.filter(col("rank") == top).select("lang")
            yield confirmed.join(completed_langs, "lang", "semi")
            words = scratch.hold(
                join_dimension(
                    words, completed_langs, "lang", "anti", salt_by=["phrase"]
                )
            )
            if words.isEmpty():
                return
            n_excerpts *= _ANCHOR_GROWTH
        remaining_langs = results_dir.hold(words.filter("phrase = ''").select("lang"))
        remaining_texts = narrow(texts, remaining_langs, "lang")
        counts = frequent_phrases(remaining_texts, min_count, max_words, block_bytes)
    ranked = _rank_phrases(
        _score_phrases(_with_part_counts(counts), absorbed_percent), top
    )
    yield ranked.join(remaining_langs, "lang", "semi")


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    top: int = 2000,
    text_column: str = "text",
    lang_column: str = "lang",
    block_bytes: int = BLOCK_BYTES,
    first_excerpts: int = 1 << 26,
) -> DataFrame:
    """Return the ``top`` phrases of 2 to ``max_words`` words per language, ranked by weakest split.

    The output has ``lang``, a 1-based ``rank``, ``phrase``, its count ``a``, the prefix and suffix
    counts ``l`` and ``r`` at that split, the language's total word count ``n``, and ``score``,
    which is exactly ``floor(1000 * a * n / (l * r))``. If splits tie, the first is used. Score ties
    are broken by count, then by the phrase's bytes. See :func:`frequent_phrases` for the
    definition of a phrase.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are all counted,
    other columns are ignored, and the result is empty if the input has no frequent phrases.

    Args:
        min_count: Minimum number of occurrences for a phrase to be considered.
        absorbed_percent: A phrase is dropped if a longer frequent phrase contains it and has at
            least this percentage of its count, even if the longer phrase is also dropped.
        first_excerpts: Number of rare-word occurrences to extract excerpts around in the first
            iteration. A corpus no larger than those excerpts is mined in full. Does not affect
            the result.
    """
    if min(min_count, first_excerpts) < 1 or max_words < 2:
        raise ValueError(
            "min_count and first_excerpts must be positive, and max_words at least 2"
        )
    lang = text_or_empty(coalesce(col(lang_column).cast("string"), lit("und")))
    texts = docs.select(lang.alias("lang"), text_or_empty(text_column).alias("text"))
    if estimate_source_bytes(texts) > first_excerpts * _FILE_BYTES_PER_EXCERPT:
        options = (
            min_count,
            max_words,
            absorbed_percent,
            top,
            block_bytes,
            first_excerpts,
        )
        return union_by_name(list(_mine_rarest_first(texts, *options)))
    counts = frequent_phrases(texts, min_count, max_words, block_bytes)
    return _rank_phrases(
        _score_phrases(_with_part_counts(counts), absorbed_percent), top
    )
