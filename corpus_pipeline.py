"""A five-stage pipeline that converts raw documents into training tokens.

Each stage takes a Spark session, the output of the previous stage, and the data directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from casewright.llm import decontamination, language_id, pii, simhash, tokenization
from casewright.llm.pii_examples import create_synthetic_training_df
from casewright.llm.queries import load_piece_model, read
from casewright.sources.folders import ScratchDir


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop the documents it rejects.

    Null texts and texts with no letters are dropped. A null label only excludes a row from
    training.
    """
    return language_id.drop_rejected(docs, language_id.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates.

    Null and blank texts form one cluster. A row with a null id is kept only if its cluster has no
    non-null id.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = pii.redact_personal_data(
        docs, pii.train_tagger(create_synthetic_training_df(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``lossless`` and ``n_tokens`` to every row.

    Existing columns with those names are overwritten. A null text has no tokens.
    """
    encoded_df = tokenization.encode(docs, load_piece_model())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to scratch storage."""
    docs = read(spark, sf_dir, "documents")
    scratch = ScratchDir(spark)
    for _, stage in STAGES:
        docs = scratch.hold(stage(spark, docs, sf_dir))
    return docs
