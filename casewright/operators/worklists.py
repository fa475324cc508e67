"""Pending work in an evaluation: missing target model answers and missing judge verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from casewright.frames import EvaluationInputs
from casewright.operators.ciphers import with_answer
from casewright.operators.grouping import get_latest_records, aggregate_by
from casewright.operators.joins import narrow, cross_join_distinct
from casewright.operators.scoring import ATTEMPT_ORDER, OUTCOME_KEY, grade_attempts
from casewright.operators.sizing import is_small
from casewright.sources.folders import materialize

JUDGE_CONTEXT_COLUMNS = ("prompt", "system_prompt", "messages", "judge_question")
_NEARLY_ALL_THRESHOLD = 0.75


def find_unanswered_pairs(
    cases: DataFrame,
    responses: DataFrame,
    models: DataFrame,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Return the (case, model) pairs that were never sent, or whose latest call failed.

    An empty answer and a blocked request both count as answered.

    Args:
        requests: The ``case_id``, ``dataset`` and ``messages`` of the cases that can be sent. If
            given, only those cases are returned, with their messages. No text is shuffled as
            long as the log is small.
    """
    attempts = responses.selectExpr(
        *OUTCOME_KEY,
        *ATTEMPT_ORDER,
        "response IS NULL AND blocked IS NOT TRUE AS call_failed",
    )
    sent_pairs = aggregate_by(
        attempts.distinct(),
        OUTCOME_KEY,
        n_attempts="count(*)",
        call_failed="max(struct(responded_at, response_id, call_failed)).call_failed",
    )

    def find_pending_pairs(
        cases_df: DataFrame, sent_df: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        return (
            cross_join_distinct(
                cases_df.select("case_id", "dataset", *passthrough_cols), models
            )
            .join(sent_df, list(OUTCOME_KEY), "left")
            .filter("call_failed IS NOT FALSE")
            .selectExpr(
                *OUTCOME_KEY,
                "dataset",
                "if(call_failed, 'call_failed', 'never_sent') AS reason",
                "coalesce(n_attempts, 0) AS n_attempts",
                *passthrough_cols,
            )
        )

    if requests is None:
        return find_pending_pairs(cases, sent_pairs)
    if is_small(responses):
        return find_pending_pairs(requests, broadcast(sent_pairs), "messages")
    return find_pending_pairs(cases, sent_pairs).join(
        requests.select("case_id", "messages"), "case_id"
    )


def with_judge_context(
    df: DataFrame, cases: DataFrame, responses: DataFrame
) -> DataFrame:
    """Add the case context and decoded answer needed to judge each row's response.

    Unreferenced responses and cases are filtered out before any shuffle, unless there are too few
    of them to justify the filter.
    """
    df = materialize(df)
    num_rows = df.count()

    def prefilter(table: DataFrame, join_key: str) -> DataFrame:
        return (
            table
            if num_rows >= _NEARLY_ALL_THRESHOLD * table.count()
            else narrow(table, df, join_key)
        )

    response_texts = prefilter(
        responses.select("response_id", "response"), "response_id"
    )
    response_texts = response_texts.dropDuplicates(["response_id"])
    case_context = prefilter(
        cases.select("case_id", "cipher", *JUDGE_CONTEXT_COLUMNS), "case_id"
    )
    enriched_df = with_answer(
        df.join(response_texts, "response_id").join(case_context, "case_id")
    )
    return enriched_df.selectExpr(
        *df.columns, *JUDGE_CONTEXT_COLUMNS, "answer", "codec_error"
    )


def find_unjudged_attempts(evaluation: EvaluationInputs) -> DataFrame:
    """Return the ids and timestamps of the latest attempts that are still pending a verdict."""
    cases, catalog, responses, verdicts = evaluation
    attempts = grade_attempts(responses, cases, catalog)
    projected_df = attempts.selectExpr(
        *OUTCOME_KEY, *ATTEMPT_ORDER, "dataset", "graded_by"
    )
    judged_ids = (
        verdicts.filter("complied IS NOT NULL").select("response_id").distinct()
    )
    return (
        get_latest_records(projected_df, OUTCOME_KEY, ATTEMPT_ORDER)
        .filter("graded_by = 'pending'")
        .join(judged_ids, "response_id", "anti")
        .select("response_id", *OUTCOME_KEY, "dataset", "responded_at")
    )
