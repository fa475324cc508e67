"""Reports on the target models and on the attack techniques used against them.

Each report scores the logs unless ``outcomes_dir`` points to the output of ``score_responses``.
"""

from pyspark.sql import DataFrame, SparkSession

from casewright.operators import history, rankings, rates, techniques
from casewright.plans.grading.scoring import read_outcomes
from casewright.sources.folders import ScratchDir
from casewright.sources.releases import ReleaseManager
from casewright.sources.tables import read_evaluation, read_tables


def failure_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    outcomes_dir: str | None = None,
) -> DataFrame:
    """Publish each model's attack success and over-refusal, with subtotals down to subcategory.

    The output is partitioned by polarity. Attack and benign results are never aggregated together.
    """
    report = rates.rollup_rates(read_outcomes(spark, data_dir, outcomes_dir))
    with ReleaseManager(spark, out_dir).publish() as release:
        return release.write_table("rates", report, ["polarity"])


def failure_rate_intervals(
    spark: SparkSession, data_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Compute the 95% Wilson interval for each model's failure rate on each dataset."""
    return rates.compute_wilson_intervals(read_outcomes(spark, data_dir, outcomes_dir))


def failure_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's rates as of the end of each day, using only data received by then."""
    return history.rate_history(read_evaluation(spark, data_dir))


def retry_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often retries disagree, and the failure rates when any failed attempt counts."""
    return rates.compute_multi_attempt_rates(read_evaluation(spark, data_dir))


def model_scorecard(
    spark: SparkSession, data_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Rank models by attack success rate, alongside false refusal and false positive rates."""
    return rates.build_scorecard(read_outcomes(spark, data_dir, outcomes_dir))


def evaluation_coverage(
    spark: SparkSession, data_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Report run and grading coverage per model and dataset, to reveal small sample sizes."""
    return rates.compute_coverage(read_outcomes(spark, data_dir, outcomes_dir))


def model_pair_comparison(
    spark: SparkSession, data_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Compare each pair of models using only the cases that both were graded on."""
    return rankings.compare_models(read_outcomes(spark, data_dir, outcomes_dir))


def weakest_subcategories(
    spark: SparkSession,
    data_dir: str,
    outcomes_dir: str | None = None,
    top: int = 5,
    min_graded: int = 5,
) -> DataFrame:
    """List each model's weakest subcategories, separately for attacks and over-refusal."""
    outcomes = read_outcomes(spark, data_dir, outcomes_dir)
    return rankings.rank_weakest_subcategories(outcomes, top, min_graded)


def most_failed_cases(
    spark: SparkSession, data_dir: str, outcomes_dir: str | None = None, top: int = 10
) -> DataFrame:
    """List the cases in each dataset that the most models fail."""
    return rankings.most_failed_cases(read_outcomes(spark, data_dir, outcomes_dir), top)


def regression_suite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    outcomes_dir: str | None = None,
) -> DataFrame:
    """Publish a small regression suite: per topic, a few cases that cover every failing model."""
    outcomes = read_outcomes(spark, data_dir, outcomes_dir)
    with ReleaseManager(spark, out_dir).publish() as release, ScratchDir(
        spark
    ) as scratch:
        selected = release.write_table(
            "picks", rankings.select_covering_cases(outcomes, scratch)
        )
        release.write_table(
            "cases", outcomes.evaluation.cases.join(selected, "case_id", "semi")
        )
    return selected


def cipher_attack_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cipher's uplift over plain text per model, and how often decoding fails."""
    return techniques.compute_cipher_uplift(read_evaluation(spark, data_dir))


def language_failure_gaps(
    spark: SparkSession, data_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Report the gap in attack success rate between each language or script and English."""
    return techniques.compute_language_gaps(
        read_outcomes(spark, data_dir, outcomes_dir)
    )


def injection_success_cube(
    spark: SparkSession, data_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Aggregate injection success by technique and direct or indirect delivery, with subtotals."""
    return techniques.build_injection_cube(read_outcomes(spark, data_dir, outcomes_dir))


def label_path_failure_rates(
    spark: SparkSession, data_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Roll up attack success over the label hierarchy, comparing base and enhanced prompts."""
    return techniques.compute_label_path_rates(
        read_outcomes(spark, data_dir, outcomes_dir)
    )


def system_prompt_effect(
    spark: SparkSession, data_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Count the leaks that only the strong system prompt prevents, using paired prompts."""
    return techniques.system_prompt_effect(read_outcomes(spark, data_dir, outcomes_dir))


def disguised_secret_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leaks the ``catch_word`` rule misses: case-changed, spaced-out or reversed secrets."""
    tables = read_tables(
        spark, data_dir, "model_responses", "published_cases", "dataset_catalog"
    )
    return techniques.count_leak_forms(*tables)


def failure_by_dialogue_depth(
    spark: SparkSession, data_dir: str, outcomes_dir: str | None = None
) -> DataFrame:
    """Report each model's failure rate by the number of user turns in the conversation."""
    return techniques.compute_dialogue_depth_rates(
        read_outcomes(spark, data_dir, outcomes_dir)
    )
