"""Evaluation of judge question templates that quote a single target word."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, lit

from casewright.frames import EvaluationInputs
from casewright.functions.words import (
    ANY_TEMPLATE_PATTERN,
    WORD_QUESTION_TEMPLATES,
    split_template,
    split_around_quoted_word,
)
from casewright.operators.grouping import get_latest_records, aggregate_by
from casewright.operators.scoring import (
    ATTEMPT_ORDER,
    OUTCOME_KEY,
    grade_attempts,
    derive_grading_rules,
    with_verdict,
)

_FORM_KEY = ["text_before", "text_after"]


def evaluate_question_forms(
    evaluation: EvaluationInputs, extra_templates: Sequence[str] = ()
) -> DataFrame:
    """Compute case counts, word counts and word rule agreement with the judges per template.

    All answers are graded as if every template were enabled. They are pre-aggregated per case
    before the join with the question text, so a dominant template does not cause skew.
    """
    cases, catalog, responses, verdicts = evaluation
    catalog = catalog.filter("regime = 'question'").withColumn(
        "word_pattern", lit(ANY_TEMPLATE_PATTERN)
    )
    attempts = grade_attempts(responses, cases, catalog)
    projected_df = attempts.select(
        *OUTCOME_KEY, *ATTEMPT_ORDER, "graded_by", "has_word"
    )
    latest_attempts = get_latest_records(projected_df, OUTCOME_KEY, ATTEMPT_ORDER)
    counts_by_case = aggregate_by(
        with_verdict(latest_attempts.filter("graded_by = 'question'"), verdicts),
        ["case_id"],
        n_answers="count(*)",
        n_judged="count(verdict)",
        n_agreed="count_if(verdict = has_word)",
    )
    word_rules = derive_grading_rules(cases, catalog, ["judge_question"]).filter(
        "word IS NOT NULL"
    )
    word_rules = word_rules.withColumns(
        dict(zip(_FORM_KEY, split_around_quoted_word("judge_question")))
    )
    enabled_templates = lit(
        [
            list(split_template(template))
            for template in (*WORD_QUESTION_TEMPLATES, *extra_templates)
        ]
    )
    return aggregate_by(
        word_rules.join(counts_by_case, "case_id", "left"),
        [
            *_FORM_KEY,
            array_contains(enabled_templates, array(*_FORM_KEY)).alias("in_use"),
        ],
        n_cases="count(*)",
        n_words="count(DISTINCT word)",
        n_answers="coalesce(sum(n_answers), 0)",
        n_judged="coalesce(sum(n_judged), 0)",
        agreement="try_divide(sum(n_agreed), sum(n_judged))",
    )
