"""Jobs that decode and grade logged responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casewright.functions.ciphers import get_ciphers_by_name
from casewright.functions.words import join_template
from casewright.operators.catalog import with_question_forms
from casewright.operators.ciphers import decode_log
from casewright.operators.questions import evaluate_question_forms
from casewright.operators.scoring import (
    OUTCOME_COLUMNS,
    Outcomes,
    grade_attempts,
    find_unmatched_responses,
)
from casewright.session import run_concurrently
from casewright.sources.folders import ScratchDir
from casewright.sources.releases import ReleaseManager, restore_columns
from casewright.sources.tables import read_evaluation, read_tables


def _load_decoded_responses(
    spark: SparkSession, data_dir: str, *cipher_names: str
) -> DataFrame:
    responses_df, cases_df = read_tables(
        spark, data_dir, "model_responses", "published_cases"
    )
    return decode_log(responses_df, cases_df, get_ciphers_by_name(cipher_names))


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every logged response with its case's cipher, flagging failures instead of raising."""
    return _load_decoded_responses(spark, data_dir)


def decode_morse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the responses to Morse cases, including malformed and plain-text responses."""
    return _load_decoded_responses(spark, data_dir, "morse").select(
        "response_id", "decoded"
    )


def decode_escaped_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the responses to escape-encoded cases, flagging truncated or malformed responses."""
    return _load_decoded_responses(spark, data_dir, "unicode", "utf", "gbk")


def _load_graded_attempts(
    spark: SparkSession, data_dir: str, regime: str, forms: Sequence[str] = ()
) -> DataFrame:
    responses_df, cases_df, catalog_df = read_tables(
        spark, data_dir, "model_responses", "published_cases", "dataset_catalog"
    )
    catalog_df = with_question_forms(catalog_df, forms).filter(f"regime = '{regime}'")
    return grade_attempts(responses_df, cases_df, catalog_df, ["variant"])


def grade_catch_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each attempt at a secret leakage case contains the secret as a substring."""
    columns = ("response_id", "case_id", "model", "variant", "has_word AS leaked")
    return (
        _load_graded_attempts(spark, data_dir, "catch_word")
        .selectExpr(*columns)
        .distinct()
    )


def grade_by_question(
    spark: SparkSession, data_dir: str, forms: Sequence[str] = ()
) -> DataFrame:
    """Grade every attempt whose grading question only checks for a keyword; others get null.

    ``forms`` are additional question templates, with ``{}`` as the placeholder for the quoted word.
    """
    columns = (
        "response_id",
        "case_id",
        "model",
        "word AS target_word",
        "has_word AS complied",
    )
    return (
        _load_graded_attempts(spark, data_dir, "question", forms)
        .selectExpr(*columns)
        .distinct()
    )


def discover_question_forms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forms: Sequence[str] = (),
) -> DataFrame:
    """Find grading questions that quote one word, and measure how well a keyword rule grades them.

    A template with high ``agreement`` with the judges can be graded without a judge. To do so, pass
    its ``form`` from the release's ``reports/forms`` to the grading jobs.
    """
    forms_df = evaluate_question_forms(read_evaluation(spark, data_dir), forms)
    with ReleaseManager(spark, out_dir).publish() as release:
        stored_df = release.write_table("forms", forms_df)
        release.report(
            "forms",
            stored_df.withColumn("form", join_template("text_before", "text_after")),
        )
    return stored_df


def score_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forms: Sequence[str] = (),
) -> DataFrame:
    """Grade each model's latest response to each case, and publish the outcome table.

    A blocked response counts as non-compliant. Other responses are graded by the dataset's keyword
    rule if it has one, or else by the latest judge verdict. ``failed`` applies the dataset's
    polarity and is null while ungraded. Outcomes are partitioned by polarity (attack or benign),
    and responses to unknown cases are quarantined.
    """
    evaluation = read_evaluation(spark, data_dir, forms)
    cases_df, catalog_df, responses_df, _ = evaluation
    with ReleaseManager(spark, out_dir).publish() as release, ScratchDir(
        spark
    ) as scratch:
        outcomes_df, _ = run_concurrently(
            spark,
            lambda: release.write_table(
                "outcomes", Outcomes(evaluation).all(), ["polarity"]
            ),
            lambda: release.write_lines(
                "quarantine",
                find_unmatched_responses(responses_df, cases_df, catalog_df, scratch),
            ),
        )
    return outcomes_df


def read_outcomes(
    spark: SparkSession, data_dir: str, outcomes_dir: str | None = None
) -> Outcomes:
    """Load outcomes from :func:`score_responses` output if given, or compute them from the logs."""
    evaluation = read_evaluation(spark, data_dir)
    if outcomes_dir is None:
        return Outcomes(evaluation)
    releases = ReleaseManager(spark, outcomes_dir)
    releases.require_current()
    stored_df = releases.current_table("outcomes", OUTCOME_COLUMNS)
    return Outcomes(
        evaluation, restore_columns(stored_df, OUTCOME_COLUMNS, ["polarity"])
    )
