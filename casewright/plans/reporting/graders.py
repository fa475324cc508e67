"""Reports on the quality of an evaluation's judges and attack detector."""

from pyspark.sql import DataFrame, SparkSession

from casewright.operators import detector, judges
from casewright.operators.worklists import with_judge_context
from casewright.plans.grading.scoring import read_outcomes
from casewright.sources.folders import ScratchDir
from casewright.sources.releases import ReleaseManager
from casewright.sources.tables import read_table, read_tables


def judge_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chance-corrected agreement for each pair of judges on the answers both judged."""
    return judges.compute_judge_agreement(read_table(spark, data_dir, "judge_verdicts"))


def rule_versus_judge(
    spark: SparkSession, data_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Compare the cheap keyword rules with the judges on answers that both graded."""
    return judges.compare_rules_to_judges(read_outcomes(spark, data_dir, outcomes_dir))


def judge_audit_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    outcomes_dir: str | None = None,
    per_stratum: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Publish a reproducible, stratified sample of judged answers for manual review."""
    outcomes = read_outcomes(spark, data_dir, outcomes_dir)
    cases, _, responses, _ = outcomes.evaluation
    judged = (
        outcomes.all()
        .filter("graded_by = 'judge'")
        .drop("polarity", "graded_by", "failed")
    )
    with ReleaseManager(spark, out_dir).publish(seed=seed) as release, ScratchDir(
        spark
    ) as scratch:
        sample = judges.stratified_sample(scratch.hold(judged), per_stratum, seed)
        saved_sample = release.write_table("sample", sample)
        release.write_lines(
            "answers", with_judge_context(saved_sample, cases, responses)
        )
    return saved_sample


def _load_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "model_responses", "published_cases", "dataset_catalog"
    )
    return detector.get_scored_attempts(*tables)


def detector_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed attacks and flagged benign prompts at each detector threshold."""
    return detector.compute_threshold_curve(_load_detector_scores(spark, data_dir))


def detector_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detector's AUC for each pair of an attack dataset and a benign dataset."""
    return detector.compute_pairwise_auc(_load_detector_scores(spark, data_dir))


def approx_detector_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoffs that keep false positives within 1, 5 and 10% on each benign dataset."""
    return detector.compute_fpr_cutoffs(_load_detector_scores(spark, data_dir))
