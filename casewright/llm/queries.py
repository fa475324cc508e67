"""Queries that run the corpus operators with production parameters on a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from casewright.frames import create_literal_df
from casewright.llm import (
    decontamination,
    language_id,
    mixing,
    pii,
    quality,
    simhash,
    tokenization,
)
from casewright.llm.collocations import mine_collocations
from casewright.llm.columns import normalize_whitespace, word_count
from casewright.llm.filter_audit import audit_filters, compute_filter_signals
from casewright.llm.html_extraction import extract_main_text
from casewright.llm.piece_model import PieceModel, read_model
from casewright.llm.pii_examples import create_synthetic_training_df
from casewright.llm.substring_dedup import remove_duplicate_substrings
from casewright.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from casewright.operators.grouping import aggregate_by
from casewright.operators.sizing import repartition_for_parallelism
from casewright.sources.folders import materialize
from casewright.sources.tables import table_path

URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)
_DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Read the given columns of a Parquet table, or all columns if none are given."""
    return spark.read.parquet(table_path(data_dir, table)).select(*columns or "*")


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model from ``path``, or the default model in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a SentencePiece model file, or set TOKENIZER_DIR")
    return read_model(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_PIECE_MODEL))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 13-grams and return each document's word counts and cleaned-text hash."""
    deduplicated = remove_duplicate_substrings(
        read(spark, data_dir, "documents", "doc_id", "text"), window=13
    )
    digest = sha2(normalize_whitespace(col("kept_text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and max containment."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    docs_with_matches = decontamination.find_benchmark_items(
        docs, read(spark, data_dir, "benchmark")
    )
    return docs_with_matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("max_containment"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 25% of them from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out)
    model = language_id.train_language_model(docs.filter("NOT held_out"))
    return language_id.identify_language(docs.drop("lang"), model).drop("text")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its character count."""
    texts = extract_main_text(read(spark, data_dir, "pages", "page_id", "url", "html"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a hash of the regex spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_regex_spans(kind: str) -> Column:
        return size(F.filter(regex_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read(spark, data_dir, "documents", "doc_id", "text")
    regex_spans = F.filter("spans", lambda span: ~span["learned"])
    return pii.find_personal_data(
        docs, pii.train_tagger(create_synthetic_training_df(spark))
    ).select(
        "doc_id",
        *(count_regex_spans(kind).alias(f"n_{kind}") for kind in pii.PATTERN_KINDS),
        sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def sentencepiece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    encoded = tokenization.encode(docs, load_piece_model(model_path)).drop("text")
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def url_filtering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    rules = create_literal_df(spark, URL_RULES, dict.fromkeys(URL_RULES[0], "string"))
    return apply_url_rules(
        read(spark, data_dir, "pages", "page_id", "url"), rules
    ).drop("url")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, boilerplate removal statistics and ``kept`` flag."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "source")
    docs_with_metrics = quality.remove_frequent_lines(
        quality.compute_text_metrics(docs)
    )
    failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return docs_with_metrics.select(
        "doc_id",
        *quality.METRIC_FIELDS,
        failed.alias("base_failed"),
        (~failed & ~col("depleted")).alias("kept"),
        "n_removed_lines",
        "kept_share",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    groups = simhash.group_near_duplicates(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a budget of 150% of the corpus, up to 2 epochs."""
    docs = repartition_for_parallelism(
        read(spark, data_dir, "documents", "doc_id", "text", "source")
    )
    doc_sizes = materialize(docs.withColumn("size", word_count("text")).drop("text"))
    weights = mixing.assign_cyclic_weights(doc_sizes, (5, 2, 1))
    mix_plan = mixing.plan_mix(doc_sizes, weights, budget_share=1.5, max_epochs=2)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "repeats", "source"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases seen at least 100 times."""
    docs = read(spark, data_dir, "documents", "text", "lang")
    return mine_collocations(
        docs, min_count=100, max_words=5, absorbed_percent=100, top=2000
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the five standard filters remove, and the cost, per source and filter order."""
    signals = compute_filter_signals(
        read(spark, data_dir, "documents", "doc_id", "text", "source")
    )
    labels = aggregate_by(
        read(spark, data_dir, "labels"),
        ["doc_id"],
        is_good="bool_or(quality = 1)",
        is_toxic="bool_or(toxic = 1)",
    )
    labelled = signals.join(labels, "doc_id", "left")
    return audit_filters(
        labelled, losses={"good_lost": "is_good", "toxic_lost": "is_toxic"}
    )
