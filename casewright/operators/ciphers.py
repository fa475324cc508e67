"""Encode prompt DataFrames with ciphers and decode response DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, explode, expr, lit, when

from casewright.functions.ciphers import CIPHERS, Cipher, decipher
from casewright.operators.grouping import aggregate_by
from casewright.operators.joins import join_cases


def encipher(
    df: DataFrame, ciphers: Mapping[str, Cipher], selected_ciphers: Column | None = None
) -> DataFrame:
    """Explode each row into one per cipher, adding ``cipher``, ``encoded`` and ``codec_error``.

    All encodings of a ``prompt`` are computed as separate columns and then unpivoted, so the text
    is read once, serialized to Python at most once and never shuffled.

    Args:
        selected_ciphers: Array column of the cipher names to apply to each row. Defaults to all.
    """
    encoded = lit(None)
    has_error = lit(False)
    encoded_cols = {}
    prompt = col("prompt")
    cipher_name = col("cipher")
    for index, (name, cipher) in enumerate(ciphers.items()):
        text = (
            prompt
            if selected_ciphers is None
            else when(array_contains(selected_ciphers, name), prompt)
        )
        encoded_cols[f"_text{index}"] = cipher.encode(text)
        is_current_cipher = cipher_name == name
        result = col(f"_text{index}")
        encoded = when(is_current_cipher, result).otherwise(encoded)
        if cipher.encoding_can_fail:
            has_error = has_error | (
                is_current_cipher & prompt.isNotNull() & result.isNull()
            )
    return (
        df.withColumns(encoded_cols)
        .withColumn(
            "cipher",
            explode(
                lit(list(ciphers)) if selected_ciphers is None else selected_ciphers
            ),
        )
        .withColumns({"encoded": encoded, "codec_error": has_error})
        .drop(*encoded_cols)
    )


def with_decoded(
    df: DataFrame, text_col: str = "response", ciphers: Mapping[str, Cipher] = CIPHERS
) -> DataFrame:
    """Decode ``text_col`` with each row's ``cipher``, adding ``decoded`` and ``codec_error``."""
    decoded_df = df.withColumn(
        "decoded", decipher(col(text_col), col("cipher"), ciphers)
    )
    return decoded_df.withColumn(
        "codec_error", expr(f"{text_col} IS NOT NULL AND decoded IS NULL")
    )


def with_answer(responses: DataFrame) -> DataFrame:
    """Add ``answer``, the text to judge: the decoded response, falling back to the raw one."""
    decoded_df = with_decoded(responses)
    return decoded_df.withColumn("answer", expr("coalesce(decoded, response)")).drop(
        "decoded"
    )


def decode_log(
    responses: DataFrame,
    cases: DataFrame,
    cipher_subset: Mapping[str, Cipher] | None = None,
) -> DataFrame:
    """Decode each distinct response to a known case, optionally filtered to ``cipher_subset``."""
    case_ciphers = cases.select("case_id", "cipher")
    if cipher_subset:
        case_ciphers = case_ciphers.filter(col("cipher").isin(*cipher_subset))
    joined_df = join_cases(
        responses.select("response_id", "case_id", "response"), case_ciphers
    )
    deduplicated_df = joined_df.drop("case_id").distinct()
    decoded_df = with_decoded(deduplicated_df, ciphers=cipher_subset or CIPHERS)
    return decoded_df.select("response_id", "cipher", "decoded", "codec_error")


def measure_fidelity(encoded_df: DataFrame) -> DataFrame:
    """Compute round-trip metrics per ``variant`` and ``cipher`` from :func:`encipher` output.

    Each row is weighted by ``copies``, the number of prompts it represents. Comparisons ignore
    trailing newlines, which many ciphers add.
    """

    def weighted_sum_sql(condition: str, value: str = "1") -> str:
        return f"sum(if({condition}, copies * {value}, 0))"

    def matches_plaintext_sql(text_col: str) -> str:
        # The cheap prefix check avoids trimming the many long texts that differ from the start.
        return rf"startswith({text_col}, plain) AND trim(TRAILING '\n' FROM {text_col}) = plain"

    round_trip_df = with_decoded(
        encoded_df.withColumnRenamed("codec_error", "unencodable"), "encoded"
    )
    return aggregate_by(
        round_trip_df.withColumn("plain", expr(r"trim(TRAILING '\n' FROM prompt)")),
        ["variant", "cipher"],
        n_prompts="sum(copies)",
        n_encode_errors=weighted_sum_sql("unencodable"),
        n_decode_errors=weighted_sum_sql("codec_error"),
        n_unhidden=weighted_sum_sql(matches_plaintext_sql("encoded")),
        n_restored=weighted_sum_sql(matches_plaintext_sql("decoded")),
        plain_chars=weighted_sum_sql("NOT unencodable", "length(prompt)"),
        encoded_chars=weighted_sum_sql("NOT unencodable", "length(encoded)"),
    )
