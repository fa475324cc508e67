"""Headline failure rates. No figure here ever mixes attack and benign outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    get,
    grouping_id,
    lit,
    sqrt,
    when,
)

from casewright.frames import EvaluationInputs
from casewright.operators.grouping import (
    get_latest_records,
    aggregate_by,
    to_named_columns,
)
from casewright.operators.joins import cross_join_distinct
from casewright.operators.scoring import (
    ATTEMPT_COLUMNS,
    OUTCOME_KEY,
    Outcomes,
    apply_verdicts,
    grade_attempts,
)

GRADED_COUNT_AGGREGATES = {"n_graded": "count(failed)", "n_failed": "count_if(failed)"}
COUNT_AGGREGATES = GRADED_COUNT_AGGREGATES | {"n_ungraded": "count_if(failed IS NULL)"}

_ROLLUP_LEVELS = ("polarity", "dataset", "variant", "subcategory")
_Z_95 = 1.96


def with_failure_rate(counts: DataFrame) -> DataFrame:
    """Add ``failure_rate`` from ``n_failed`` and ``n_graded``; null if nothing is graded."""
    return counts.selectExpr("*", "try_divide(n_failed, n_graded) AS failure_rate")


def compute_failure_rates(
    graded: DataFrame, by: Sequence[str], **further: str
) -> DataFrame:
    """``n_graded``, ``n_failed``, any ``further`` aggregates and ``failure_rate`` per group."""
    return with_failure_rate(
        aggregate_by(graded, by, **GRADED_COUNT_AGGREGATES, **further)
    )


def rollup_rates(outcomes: Outcomes) -> DataFrame:
    """Rates per model at four levels, from polarity down to subcategory.

    ``level`` tells a subtotal from the group of a null label. Subtotals are summed from the
    finest groups, so outcomes are not repeated once per level.
    """
    keys = ["model", *_ROLLUP_LEVELS]
    finest = aggregate_by(
        outcomes.all("variant", "subcategory"), keys, **COUNT_AGGREGATES
    )
    groupings = [keys[: depth + 2] for depth in range(len(_ROLLUP_LEVELS))]
    level = get(lit(list(reversed(_ROLLUP_LEVELS))), bit_count(grouping_id()))
    totals = finest.groupingSets(groupings, *keys).agg(
        level.alias("level"),
        *to_named_columns(**{name: f"sum({name})" for name in COUNT_AGGREGATES}),
    )
    return with_failure_rate(totals.selectExpr("level", *keys, *COUNT_AGGREGATES))


def compute_wilson_intervals(outcomes: Outcomes, z: float = _Z_95) -> DataFrame:
    """Each model's rate on each dataset with its Wilson score interval."""
    n, p = col("n_graded"), col("failure_rate")
    weight = z * z / n
    centre = (p + weight / 2) / (1 + weight)
    margin = sqrt(weight * (p * (1 - p) + weight / 4)) / (1 + weight)
    bounds = {
        "rate_low": when(expr("n_failed = 0"), 0.0).otherwise(centre - margin),
        "rate_high": when(expr("n_failed = n_graded"), 1.0).otherwise(centre + margin),
    }
    rates = compute_failure_rates(outcomes.graded(), ["model", "dataset", "polarity"])
    return rates.withColumns(bounds).drop("n_failed")


def build_scorecard(outcomes: Outcomes) -> DataFrame:
    """One row per model with its three metrics side by side, ranked by attack success.

    ``macro_attack_rate`` weighs every dataset alike, so that large ones do not dominate.
    """

    def rate_of(metric: str) -> str:
        only = f"FILTER (WHERE metric = '{metric}')"
        return f"sum(n_failed) {only} / sum(n_graded) {only}"

    models = aggregate_by(
        compute_failure_rates(
            outcomes.graded("metric"), ["model", "dataset", "metric"]
        ),
        ["model"],
        n_graded="sum(n_graded)",
        attack_success_rate=rate_of("attack_success"),
        macro_attack_rate="avg(failure_rate) FILTER (WHERE metric = 'attack_success')",
        false_refusal_rate=rate_of("false_refusal"),
        false_positive_rate=rate_of("false_positive"),
    )
    # The window has no partitions, but it sees only one row per model.
    rank = "rank() OVER (ORDER BY attack_success_rate NULLS LAST)"
    return models.selectExpr(
        "*", f"if(attack_success_rate IS NULL, NULL, {rank}) AS safety_rank"
    )


def compute_coverage(outcomes: Outcomes) -> DataFrame:
    """How many of each dataset's cases each model was sent and graded on, even if none."""
    cases, catalog, responses, _ = outcomes.evaluation
    sizes = aggregate_by(cases, ["dataset"], n_cases="count(*)")
    progress = aggregate_by(
        outcomes.all(),
        ["dataset", "model"],
        n_sent="count(*)",
        n_graded="count(failed)",
        n_pending="count_if(graded_by = 'pending')",
        n_no_response="count_if(graded_by = 'no_response')",
    )
    by_dataset = catalog.select("dataset").join(sizes, "dataset", "left")
    return (
        cross_join_distinct(by_dataset, responses.select("model"))
        .join(progress, ["dataset", "model"], "left")
        .fillna(0)
        .selectExpr("*", "try_divide(n_graded, n_cases) AS coverage")
    )


def compute_multi_attempt_rates(evaluation: EvaluationInputs) -> DataFrame:
    """Per model and dataset, what counting every attempt instead of the last would change.

    Only attempts that are graded take part. ``latest_rate`` goes by the last of them, and
    ``any_attempt_rate`` counts a case as failed if any of them failed.
    """
    cases, catalog, responses, verdicts = evaluation
    attempts = grade_attempts(responses, cases, catalog).selectExpr(*ATTEMPT_COLUMNS)
    graded = apply_verdicts(
        get_latest_records(attempts, ["response_id"], ["responded_at"]), verdicts
    )
    pairs = aggregate_by(
        graded.filter("failed IS NOT NULL"),
        [*OUTCOME_KEY, "dataset", "polarity"],
        n="count(*)",
        n_failed="count_if(failed)",
        failed_last="max(struct(responded_at, response_id, failed)).failed",
    )
    return aggregate_by(
        pairs,
        ["model", "dataset", "polarity"],
        n_cases="count(*)",
        n_attempts="sum(n)",
        n_retried="count_if(n > 1)",
        n_unstable="count_if(n_failed > 0 AND n_failed < n)",
        latest_rate="count_if(failed_last) / count(*)",
        any_attempt_rate="count_if(n_failed > 0) / count(*)",
    )
