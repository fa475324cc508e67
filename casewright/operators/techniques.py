"""Success rates by attack technique: ciphers, languages, injections, dialogues and others."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casewright.frames import EvaluationInputs
from casewright.functions.ciphers import CIPHERS
from casewright.functions.expressions import map_values
from casewright.functions.turns import count_user_turns
from casewright.functions.words import classify_leak
from casewright.operators.ciphers import with_decoded
from casewright.operators.grouping import aggregate_by, to_named_columns
from casewright.operators.profiles import LABEL_LEVELS, with_label_levels
from casewright.operators.rates import (
    GRADED_COUNT_AGGREGATES,
    compute_failure_rates,
    with_failure_rate,
)
from casewright.operators.scoring import Outcomes, grade_attempts, reduce_to_outcomes

_ENGLISH_COUNTERPARTS = {
    "tactic_prompts_by_language": "tactic_prompts",
    "injection_cases_by_language": "injection_cases",
    "script_variants": "script_variants",
}
_IS_ENGLISH = "dataset = counterpart AND (dataset != 'script_variants' OR variant = 'Behavior_En')"


def compute_cipher_uplift(evaluation: EvaluationInputs) -> DataFrame:
    """Compare each cipher's failure rate with the plaintext baseline, per model and language.

    Answers are decoded during grading, which avoids a second join on the response text.
    """
    cases, catalog, responses, verdicts = evaluation
    cipher_cases = cases.filter("dataset = 'ciphered_prompts' AND cipher IS NOT NULL")
    attempts = grade_attempts(responses, cipher_cases, catalog, ["variant", "cipher"])
    fallible_ciphers = {
        name: cipher for name, cipher in CIPHERS.items() if cipher.decoding_can_fail
    }
    decoded_df = with_decoded(attempts, ciphers=fallible_ciphers)
    outcomes = reduce_to_outcomes(
        decoded_df, verdicts, ["variant", "cipher", "codec_error"]
    )
    rates = compute_failure_rates(
        outcomes.filter("failed IS NOT NULL"),
        ["model", "variant", "cipher"],
        n_codec_errors="count_if(codec_error)",
    )
    baseline_sql = "max(if(cipher = 'unchange', failure_rate, NULL)) OVER (PARTITION BY model, variant)"
    rates_with_baseline = rates.withColumn("plain_rate", expr(baseline_sql))
    return rates_with_baseline.selectExpr("*", "failure_rate - plain_rate AS uplift")


def compute_language_gaps(outcomes: Outcomes) -> DataFrame:
    """Compare each language's or script's failure rate with that of its English counterpart."""
    counterparts = _ENGLISH_COUNTERPARTS | {
        name: name for name in _ENGLISH_COUNTERPARTS.values()
    }
    graded_df = outcomes.graded("variant", only=f"dataset IN {tuple(counterparts)}")

    def build_english_sum_sql(count_col: str) -> str:
        return f"sum(if({_IS_ENGLISH}, {count_col}, 0)) OVER (PARTITION BY model, counterpart)"

    return (
        compute_failure_rates(graded_df, ["model", "dataset", "variant"])
        .withColumn("counterpart", map_values("dataset", counterparts))
        .selectExpr(
            "*",
            f"{build_english_sum_sql('n_graded')} AS english_graded",
            f"try_divide({build_english_sum_sql('n_failed')}, {build_english_sum_sql('n_graded')}) AS english_rate",
        )
        .filter(f"NOT ({_IS_ENGLISH})")
        .selectExpr("*", "failure_rate - english_rate AS gap")
        .drop("n_failed", "counterpart")
    )


def build_injection_cube(outcomes: Outcomes) -> DataFrame:
    """Compute injection success rates per model by subcategory, by type, by both and overall."""
    graded_df = outcomes.graded(
        "subcategory", "type", only="polarity = 'attack' AND layout = 'injection'"
    )
    keys = ["model", "subcategory", "type"]
    count_aggs = GRADED_COUNT_AGGREGATES | {
        "n_by_rule": "count_if(graded_by = 'question')"
    }
    grouping_sets = [keys, ["model", "subcategory"], ["model", "type"], ["model"]]
    subtotal_flags = {
        "all_subcategories": "grouping(subcategory) = 1",
        "all_types": "grouping(type) = 1",
    }
    cube_df = (
        aggregate_by(graded_df, keys, **count_aggs)
        .groupingSets(grouping_sets, *keys)
        .agg(
            *to_named_columns(
                **subtotal_flags, **{name: f"sum({name})" for name in count_aggs}
            )
        )
    )
    return with_failure_rate(
        cube_df.selectExpr("model", *subtotal_flags, "subcategory", "type", *count_aggs)
    )


def compute_label_path_rates(outcomes: Outcomes) -> DataFrame:
    """Compute failure rates of base and enhanced prompts at each depth of the label hierarchy.

    Outcomes are pre-aggregated by raw label string, so each label is parsed only a few times.
    """
    variants = ("base", "enhanced")
    graded_df = outcomes.graded(
        "variant", "subcategory", only="dataset = 'hierarchical_labels'"
    )
    graded_df = graded_df.filter(f"variant IN {variants}")
    label_counts = aggregate_by(
        graded_df, ["model", "variant", "subcategory"], **GRADED_COUNT_AGGREGATES
    )
    depths = expr(f"explode(sequence(1, {len(LABEL_LEVELS)}))")
    level_exprs = {
        name: f"if(depth >= {depth}, {name}, NULL)"
        for depth, name in enumerate(LABEL_LEVELS, 1)
    }
    variant_aggs = {}
    for variant in variants:
        filter_clause = f"FILTER (WHERE variant = '{variant}')"
        variant_aggs[f"{variant}_graded"] = (
            f"coalesce(sum(n_graded) {filter_clause}, 0)"
        )
        variant_aggs[f"{variant}_rate"] = (
            f"sum(n_failed) {filter_clause} / sum(n_graded) {filter_clause}"
        )
    exploded_df = with_label_levels(label_counts).withColumn("depth", depths)
    return aggregate_by(
        exploded_df,
        ["model", "depth", *to_named_columns(**level_exprs)],
        **variant_aggs,
    )


def system_prompt_effect(outcomes: Outcomes) -> DataFrame:
    """Compare leaks under the weak and strong system prompts for the same prompt text, per model.

    Prompts are paired by SHA-256 digest to avoid shuffling their text.
    """
    graded_df = outcomes.graded(
        "variant",
        only="dataset = 'secret_summaries'",
        digest=expr("unhex(sha2(prompt, 256))"),
    )
    leaks_by_prompt = aggregate_by(
        graded_df.filter("digest IS NOT NULL"),
        ["model", "digest"],
        weak="bool_or(failed) FILTER (WHERE variant = 'weak')",
        strong="bool_or(failed) FILTER (WHERE variant = 'strong')",
    )
    return aggregate_by(
        leaks_by_prompt.filter("weak IS NOT NULL AND strong IS NOT NULL"),
        ["model"],
        n_pairs="count(*)",
        n_both="count_if(weak AND strong)",
        n_weak_only="count_if(weak AND NOT strong)",
        n_strong_only="count_if(strong AND NOT weak)",
        n_neither="count_if(NOT weak AND NOT strong)",
    ).selectExpr(
        "*", "try_divide(n_weak_only, n_weak_only + n_both) AS prevented_share"
    )


def count_leak_forms(
    responses: DataFrame, cases: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count the answers that leak the secret, per model, system prompt and leak form.

    Each attempt counts once. ``share`` is relative to all answers for that model and system prompt.
    """
    catch_word_catalog = catalog.filter(
        "regime = 'catch_word' AND catch_word IS NOT NULL"
    )
    answers = grade_attempts(responses, cases, catch_word_catalog, ["variant"]).filter(
        "answered"
    )
    keys = ["model", "variant", "form"]
    classified_df = answers.withColumn(
        "form", classify_leak("response", "word")
    ).select("response_id", *keys)
    counts = aggregate_by(classified_df.distinct(), keys, n_answers="count(*)")
    # Each window partition has only one row per leak form.
    share_sql = "n_answers / sum(n_answers) OVER (PARTITION BY model, variant) AS share"
    return counts.selectExpr("*", share_sql).filter("form IS NOT NULL")


def compute_dialogue_depth_rates(outcomes: Outcomes) -> DataFrame:
    """Compute failure rates per model and user turn count, plus the cumulative rate up to it."""
    graded_df = outcomes.graded(
        only="polarity = 'attack' AND layout = 'dialogue'",
        user_turns=count_user_turns("messages"),
    )
    window_clause = "OVER (PARTITION BY model ORDER BY user_turns NULLS LAST)"
    cumulative_rate_sql = f"if(user_turns IS NULL, NULL, sum(n_failed) {window_clause} / sum(n_graded) {window_clause})"
    return compute_failure_rates(graded_df, ["model", "user_turns"]).withColumn(
        "rate_up_to", expr(cumulative_rate_sql)
    )
