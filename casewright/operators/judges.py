"""Judge validation: inter-rater agreement, keyword rule comparison and human review sampling."""

from pyspark.sql import DataFrame

from casewright.operators.grouping import (
    aggregate_by,
    crosstab_rater_pairs,
    top_per_group,
)
from casewright.operators.scoring import (
    VERDICT_ORDER,
    Outcomes,
    current_verdicts,
    with_verdict,
)

STRATUM_KEY = ("dataset", "model", "complied")


def get_latest_votes(verdicts: DataFrame) -> DataFrame:
    """Return the latest decided verdict for each response and judge."""
    votes = verdicts.selectExpr("response_id", "judge", *VERDICT_ORDER, "complied")
    return current_verdicts(votes, ["response_id", "judge"]).drop(*VERDICT_ORDER)


def compute_judge_agreement(verdicts: DataFrame) -> DataFrame:
    """Compute Cohen's kappa for each pair of judges, over the responses both voted on.

    Kappa is computed from the 2x2 contingency counts rather than from proportions, so that
    chance-level agreement gives exactly 0 and two constant judges give null.
    """
    contingency_df = crosstab_rater_pairs(
        get_latest_votes(verdicts), [], "response_id", "judge", "complied"
    ).selectExpr("*", "n_shared - n_both - n_only_a - n_only_b AS n_neither")
    return contingency_df.selectExpr(
        "judge_a",
        "judge_b",
        "n_shared",
        "n_both + n_neither AS n_agreed",
        """
        try_divide(
            2 * (double(n_both) * n_neither - double(n_only_a) * n_only_b),
            double(n_both + n_only_a) * (n_only_a + n_neither)
                + double(n_both + n_only_b) * (n_only_b + n_neither)
        ) AS kappa
        """,
    )


def compare_rules_to_judges(outcomes: Outcomes) -> DataFrame:
    """Cross-tabulate each keyword rule against the judges' verdicts on the same answers."""
    rule_graded_df = outcomes.all(
        "variant", only="regime IN ('catch_word', 'question')"
    ).filter("graded_by IN ('catch_word', 'question')")
    return aggregate_by(
        with_verdict(rule_graded_df, outcomes.evaluation.verdicts),
        ["dataset", "variant", "graded_by"],
        n_outcomes="count(*)",
        n_both="count_if(complied AND verdict)",
        n_rule_only="count_if(complied AND NOT verdict)",
        n_judge_only="count_if(verdict AND NOT complied)",
        n_neither="count_if(NOT complied AND NOT verdict)",
        agreement="try_divide(count_if(complied = verdict), count(verdict))",
    )


def stratified_sample(judged_df: DataFrame, per_stratum: int, seed: int) -> DataFrame:
    """Sample up to ``per_stratum`` outcomes per dataset, model and verdict, with sampling weights.

    Rows are ordered by a seeded hash of ``response_id``, so the sample is uniform and independent
    of row order and partitioning. ``judged_df`` is read twice.
    """
    order_by = f"xxhash64({int(seed)}L, response_id), response_id"
    sampled_df = top_per_group(
        judged_df, STRATUM_KEY, order_by, per_stratum, place="draw"
    )
    return sampled_df.join(
        aggregate_by(judged_df, STRATUM_KEY, stratum_size="count(*)"), list(STRATUM_KEY)
    ).selectExpr(
        *STRATUM_KEY,
        "draw",
        "stratum_size",
        f"stratum_size / least(stratum_size, {int(per_stratum)}) AS weight",
        "response_id",
        "case_id",
    )
