"""Jobs that train baseline text classifiers and save them for later use.

Training stops once the loss changes by less than ``tolerance``. The release metadata records the
number of iterations and whether training converged within ``max_iterations``.
"""

from pyspark.sql import DataFrame, SparkSession

from casewright.frames import EvaluationInputs
from casewright.operators.catalog import filter_to_catalog
from casewright.operators.ciphers import with_answer
from casewright.operators.classifier import (
    MAX_ITERATIONS,
    TOLERANCE,
    TextClassifier,
    compute_quality_metrics,
    with_features,
)
from casewright.operators.grouping import aggregate_by
from casewright.operators.joins import join_cases, join_dimension
from casewright.operators.scoring import with_verdict
from casewright.session import run_concurrently
from casewright.sources.folders import ScratchDir
from casewright.sources.releases import ReleaseManager
from casewright.sources.tables import read_tables

# Ids divisible by this value are assigned to the test fold. All rows are still scored.
_N_FOLDS = 5


def load_classifier(spark: SparkSession, out_dir: str) -> TextClassifier:
    """Load the latest classifier that one of these jobs published under ``out_dir``."""
    return TextClassifier.load(
        ReleaseManager(spark, out_dir).require_current().part("classifier")
    )


def _get_decoded_answers(
    cases: DataFrame, responses: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return distinct, unblocked answers to known cases, decoded, with the current ``verdict``."""
    answered = responses.filter("response IS NOT NULL AND blocked IS NOT TRUE").select(
        "response_id", "case_id", "response"
    )
    matched = join_cases(answered, cases.select("case_id", "cipher"))
    return with_answer(with_verdict(matched.dropDuplicates(["response_id"]), verdicts))


def train_on_all_verdicts(
    evaluation: EvaluationInputs, scratch: ScratchDir
) -> TextClassifier:
    """Train a compliance classifier for inference on all judged answers, with no holdout set."""
    cases, _, responses, verdicts = evaluation
    judged = _get_decoded_answers(cases, responses, verdicts).filter(
        "verdict IS NOT NULL"
    )
    examples = judged.selectExpr("answer", "verdict AS label", "1 AS weight")
    return TextClassifier.train(scratch.hold(with_features(examples, "answer")))


def learned_compliance_judge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a compliance/refusal classifier on judge verdicts and score every answer.

    The decoded text is the only input. Folds are assigned by case to avoid train/test leakage.
    The release contains the classifier, the scores and the quality metrics for the test fold.
    """
    tables = read_tables(
        spark, data_dir, "published_cases", "model_responses", "judge_verdicts"
    )
    fold_expr = f"""
        CASE WHEN verdict IS NULL THEN 'unjudged' WHEN case_id % {_N_FOLDS} = 0 THEN 'test'
             ELSE 'train' END AS fold
    """
    answers = _get_decoded_answers(*tables).selectExpr(
        "response_id", fold_expr, "verdict", "answer"
    )
    with ReleaseManager(spark, out_dir).publish() as release, ScratchDir(
        spark
    ) as scratch:
        features_df = scratch.hold(with_features(answers, "answer"))
        train_df = features_df.filter("fold = 'train'")
        examples = train_df.selectExpr("features", "verdict AS label", "1 AS weight")
        classifier = TextClassifier.train(examples, tolerance, max_iterations)
        release.notes.update(classifier.fit_notes())
        scored, _ = run_concurrently(
            spark,
            lambda: release.write_table(
                "scores", classifier.predict(features_df, "p_complied")
            ),
            lambda: classifier.save(release.part("classifier")),
        )
        release.report(
            "quality",
            compute_quality_metrics(
                scored.filter("fold = 'test'"), "verdict", "p_complied"
            ),
        )
    return scored


def learned_attack_detector(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a baseline attack prompt detector and score every case in the catalog.

    Prompts are deduplicated for training and scoring, weighted by case count, and assigned to a
    single fold. The release contains the classifier, the scores and each dataset's miss rate or
    false positive rate on the test fold at a threshold of 0.5.
    """
    cases, catalog = read_tables(spark, data_dir, "published_cases", "dataset_catalog")
    digest_expr = "sha2(prompt, 256) AS digest"
    labelled = filter_to_catalog(
        cases.filter("prompt IS NOT NULL"), catalog
    ).selectExpr("case_id", "dataset", "polarity != 'benign' AS is_attack", "prompt")
    prompts = aggregate_by(
        labelled,
        ["prompt"],
        fold=f"if(min(case_id) % {_N_FOLDS} = 0, 'test', 'train')",
        n_attack="count_if(is_attack)",
        n_benign="count_if(NOT is_attack)",
    )
    with ReleaseManager(spark, out_dir).publish() as release, ScratchDir(
        spark
    ) as scratch:
        features_df = scratch.hold(
            with_features(prompts.selectExpr("*", digest_expr), "prompt")
        )
        examples = features_df.filter("fold = 'train'").selectExpr(
            "features", "stack(2, true, n_attack, false, n_benign) AS (label, weight)"
        )
        classifier = TextClassifier.train(
            examples.filter("weight > 0"), tolerance, max_iterations
        )
        release.notes.update(classifier.fit_notes())
        prompt_scores = classifier.predict(
            features_df.select("digest", "fold", "features"), "p_attack"
        )
        case_scores = join_dimension(
            labelled.selectExpr("*", digest_expr),
            prompt_scores,
            "digest",
            salt_by=["case_id"],
        )
        case_scores = case_scores.select(
            "case_id", "dataset", "fold", "is_attack", "p_attack"
        )
        scored, _ = run_concurrently(
            spark,
            lambda: release.write_table("scores", case_scores),
            lambda: classifier.save(release.part("classifier")),
        )
        error_rates = aggregate_by(
            scored.filter("fold = 'test'"),
            ["dataset", "is_attack"],
            error="if(is_attack, 'miss', 'false_positive')",
            n_rows="count(*)",
            error_rate="avg(int(is_attack != (p_attack >= 0.5)))",
        )
        release.report("error_rates", error_rates)
    return scored
