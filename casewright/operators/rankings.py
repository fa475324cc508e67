"""Failure rankings, pairwise model comparisons and greedy set cover of failing cases."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from casewright.frames import union_by_name
from casewright.operators.grouping import (
    aggregate_by,
    crosstab_rater_pairs,
    top_per_group,
)
from casewright.operators.rates import GRADED_COUNT_AGGREGATES, compute_failure_rates
from casewright.operators.scoring import Outcomes
from casewright.operators.sizing import is_small
from casewright.sources.folders import ScratchDir

_MAX_BROADCAST_TOP_N = 100


def rank_weakest_subcategories(
    outcomes: Outcomes, top_n: int = 5, min_graded: int = 5
) -> DataFrame:
    """Return the ``top_n`` subcategories by failure rate for each model and polarity.

    Groups with fewer than ``min_graded`` graded outcomes are excluded.
    """
    graded_df = outcomes.graded("subcategory").filter("subcategory IS NOT NULL")
    rates = compute_failure_rates(
        graded_df, ["model", "polarity", "dataset", "subcategory"]
    )
    ranked_df = top_per_group(
        rates.filter(f"n_graded >= {int(min_graded)} AND n_failed > 0"),
        ["model", "polarity"],
        "failure_rate DESC, n_graded DESC, dataset, subcategory",
        top_n,
    )
    return ranked_df.selectExpr(
        "model",
        "polarity",
        "place",
        "dataset",
        "subcategory",
        *GRADED_COUNT_AGGREGATES,
        "failure_rate",
    )


def most_failed_cases(outcomes: Outcomes, top_n: int = 10) -> DataFrame:
    """Return each dataset's ``top_n`` cases by the number of models that failed them.

    Prompts are joined after ranking, for the selected cases only.
    """
    cases, catalog, _, _ = outcomes.evaluation
    case_stats = aggregate_by(
        outcomes.graded(),
        ["case_id", "dataset", "polarity"],
        **GRADED_COUNT_AGGREGATES,
        failed_models="sort_array(collect_list(model) FILTER (WHERE failed))",
    )
    top_cases = top_per_group(
        case_stats.filter("n_failed > 0"),
        ["dataset"],
        "n_failed DESC, n_graded, case_id",
        top_n,
    )
    # Safe to broadcast: there are at most ``top_n`` cases per catalog row.
    if top_n <= _MAX_BROADCAST_TOP_N and is_small(catalog):
        top_cases = broadcast(top_cases)
    return top_cases.join(cases.select("case_id", "prompt"), "case_id").selectExpr(
        "dataset",
        "place",
        "polarity",
        "case_id",
        *GRADED_COUNT_AGGREGATES,
        "failed_models",
        "prompt",
    )


def compare_models(outcomes: Outcomes) -> DataFrame:
    """Compute McNemar's statistic per model pair and dataset, on the cases graded for both."""
    pair_counts = crosstab_rater_pairs(
        outcomes.graded(), ["dataset", "polarity"], "case_id", "model", "failed"
    )
    return pair_counts.selectExpr(
        "dataset",
        "model_a",
        "model_b",
        "polarity",
        "n_shared",
        "n_both",
        "n_only_a",
        "n_only_b",
        "try_divide(pow(n_only_a - n_only_b, 2), n_only_a + n_only_b) AS mcnemar",
    )


def select_covering_cases(outcomes: Outcomes, scratch: ScratchDir) -> DataFrame:
    """Select cases that cover every failing model in each topic, using greedy set cover.

    Each iteration selects one case for every topic, so there are at most as many iterations as
    models. Among cases that cover the same remaining models, only the lowest ``case_id`` can be
    selected, so each iteration keeps one candidate per set of models, regardless of topic size.
    """

    def deduplicate_candidates(df: DataFrame) -> DataFrame:
        return scratch.hold(
            aggregate_by(df, ["topic", "n_before", "models"], case_id="min(case_id)")
        )

    failures = outcomes.all("subcategory").filter("failed")
    # A struct join key keeps the join null-safe for topics with a null subcategory.
    topic = expr("struct(dataset, subcategory) AS topic")
    failed_models_sql = "sort_array(collect_list(model))"
    candidates = deduplicate_candidates(
        aggregate_by(
            failures, ["case_id", topic], models=failed_models_sql, n_before="0"
        )
    )
    selections = []
    for iteration in count(1):
        best_df = aggregate_by(
            candidates,
            ["topic"],
            best="min(struct(-size(models), case_id, models, n_before))",
        )
        selections.append(
            best_df.selectExpr(
                "topic.*",
                f"{iteration} AS pick",
                "best.case_id",
                "size(best.models) AS n_new",
                "best.n_before + size(best.models) AS n_covered",
            )
        )
        uncovered_df = candidates.join(best_df, "topic").selectExpr(
            "topic",
            "case_id",
            "array_except(models, best.models) AS models",
            "n_before + size(best.models) AS n_before",
        )
        candidates = deduplicate_candidates(uncovered_df.filter("size(models) > 0"))
        if candidates.isEmpty():
            return union_by_name(selections)
