"""Streaming monitors for the response and verdict logs. Cases and catalog are read at startup."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from casewright.frames import union_by_name
from casewright.functions.expressions import DAY_MICROS, utc_day, utc_hour
from casewright.operators.catalog import with_question_forms
from casewright.operators.ciphers import with_answer
from casewright.operators.grouping import aggregate_by
from casewright.operators.scoring import (
    ATTEMPT_COLUMNS,
    grade_attempts,
    find_unmatched_responses,
)
from casewright.plans.grading.upserts import VERDICT_COLUMNS, OutcomeStore
from casewright.session import run_concurrently
from casewright.sources.folders import ScratchDir
from casewright.sources.releases import ReleaseManager
from casewright.sources.stores import KeyedStore
from casewright.sources.tables import read_tables, stream_table
from casewright.streaming.repeats import deduplicate_stream
from casewright.streaming.runner import TriggerConfig, run_micro_batches

_LEAK_COLUMNS = {
    "hour_start": "timestamp",
    "model": "string",
    "variant": "string",
    "n_responses": "bigint",
    "n_answered": "bigint",
    "n_leaks": "bigint",
}
_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "case_id": "bigint",
    "model": "string",
    "dataset": "string",
}
_QUEUE_COLUMNS = _RESPONSE_COLUMNS | {
    "judge_question": "string",
    "answer": "string",
    "codec_error": "boolean",
}
_WAIT_COLUMNS = _RESPONSE_COLUMNS | {"responded_at": "timestamp"}
# Computed in microseconds, since adding an interval is subject to the session time zone's DST.
_DEADLINE_EXPR = f"timestamp_micros(unix_micros(responded_at) + {DAY_MICROS})"


def _stream_graded_attempts(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig,
    *label_cols: str,
    only: str = "true",
    forms: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    cases_df, catalog_df, history_df = read_tables(
        spark, data_dir, "published_cases", "dataset_catalog", "model_responses"
    )
    responses_df = stream_table(
        spark, data_dir, "model_responses", pace.files_per_batch
    )
    catalog_df = with_question_forms(catalog_df, forms).filter(only)
    return grade_attempts(
        responses_df, cases_df, catalog_df, label_cols, history_df, how
    )


def _upsert_stream(
    store: KeyedStore,
    updates_df: DataFrame,
    pace: TriggerConfig,
    deleted: str = "false",
) -> None:
    def publish_batch(batch_df: DataFrame, batch_label: str) -> None:
        with store.publish(delivery=batch_label) as release:
            store.upsert(release, batch_df, deleted=deleted)

    run_micro_batches(
        updates_df, store.releases, publish_batch, pace, output_mode="update"
    )


def stream_secret_leaks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain hourly counts of answers that leak their secret, per model and system prompt.

    Each attempt is counted once, in the hour of its response. Text is reduced to a flag before it
    reaches the state store.
    """
    key_cols = ["hour_start", "model", "variant"]
    catch_word_filter = "regime = 'catch_word'"
    attempts_df = _stream_graded_attempts(
        spark, data_dir, pace, "variant", only=catch_word_filter
    )
    flags_df = attempts_df.withColumn("hour_start", utc_hour("responded_at")).select(
        "response_id", *key_cols, "answered", "has_word"
    )
    counts_df = aggregate_by(
        deduplicate_stream(flags_df, "response_id"),
        key_cols,
        n_responses="count(*)",
        n_answered="count_if(answered)",
        n_leaks="count_if(has_word)",
    )
    store = KeyedStore(spark, out_dir, _LEAK_COLUMNS, key_cols)
    _upsert_stream(store, counts_df, pace)
    return store.read()


def stream_judge_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    forms: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate, decode and enqueue the answers that no rule can grade, and return the queue.

    Each micro-batch appends one release with its ``queue`` as JSON Lines and, in ``quarantine``,
    the responses whose case or dataset is unknown. Answers are graded first, so only queued texts
    pass through the stateful deduplication.
    """
    cases_df, catalog_df = read_tables(
        spark, data_dir, "published_cases", "dataset_catalog"
    )
    releases = ReleaseManager(spark, out_dir)

    def publish_batch(batch_df: DataFrame, batch_label: str) -> None:
        queue_df = with_answer(batch_df.filter("dataset IS NOT NULL")).select(
            *_QUEUE_COLUMNS
        )
        unmatched_df = batch_df.filter("dataset IS NULL")
        with releases.publish(
            delivery=batch_label, appended=True
        ) as release, ScratchDir(spark) as scratch:
            quarantine_df = find_unmatched_responses(
                unmatched_df, cases_df, catalog_df, scratch
            )
            run_concurrently(
                spark,
                lambda: release.write_lines("queue", queue_df),
                lambda: release.write_lines("quarantine", quarantine_df),
            )

    label_cols = ("cipher", "judge_question")
    attempts_df = _stream_graded_attempts(
        spark, data_dir, pace, *label_cols, forms=forms, how="left"
    )
    response_expr = "if(dataset IS NULL, NULL, response) AS response"
    ungraded_df = attempts_df.filter(
        "dataset IS NULL OR graded_by = 'pending'"
    ).selectExpr(*_RESPONSE_COLUMNS, "responded_at", *label_cols, response_expr)
    run_micro_batches(
        deduplicate_stream(ungraded_df, "response_id"), releases, publish_batch, pace
    )
    return releases.appended_table("queue", _QUEUE_COLUMNS, "json")


def stream_failure_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    forms: Sequence[str] = (),
) -> DataFrame:
    """Maintain the failure rate per model and dataset as responses and verdicts arrive.

    Retries and new verdicts revise earlier outcomes, so state is kept in an outcome store, into
    which each micro-batch upserts only the changed rows.
    """
    attempts_df = _stream_graded_attempts(spark, data_dir, pace, forms=forms).select(
        *ATTEMPT_COLUMNS
    )
    verdicts_df = stream_table(spark, data_dir, "judge_verdicts", pace.files_per_batch)
    store = OutcomeStore(spark, out_dir)

    def publish_batch(batch_df: DataFrame, batch_label: str) -> None:
        store.apply(
            batch_df.filter("case_id IS NOT NULL"),
            batch_df.filter("case_id IS NULL"),
            batch_label,
        )

    events_df = union_by_name([attempts_df, verdicts_df.select(*VERDICT_COLUMNS)])
    run_micro_batches(events_df, store.outcomes.releases, publish_batch, pace)
    return store.rates()


def _compute_verdict_timeliness(
    attempts_df: DataFrame, verdicts_df: DataFrame
) -> DataFrame:
    """Flag whether each response got a decided verdict within 24 hours, in any arrival order.

    The 24-hour window spans the end of the response's day and the start of the next, so only the
    last verdict of the same day and the first of the next day are needed. The state per response
    and day therefore has a fixed size, regardless of the number of verdicts.
    """
    verdict_days_df = (
        verdicts_df.filter("complied IS NOT NULL")
        .withColumn("on", utc_day("judged_at"))
        .selectExpr(
            "response_id",
            "stack(2, on, judged_at, NULL, on - 1, NULL, judged_at) AS (day, same_day, next_day)",
        )
    )
    events_df = union_by_name(
        [attempts_df.withColumn("day", utc_day("responded_at")), verdict_days_df]
    )
    attempt_aggs = {
        name: f"max({name})" for name in attempts_df.columns if name != "response_id"
    }
    daily_df = aggregate_by(
        events_df,
        ["response_id", "day"],
        **attempt_aggs,
        last="max(same_day)",
        first="min(next_day)",
    )
    on_time_expr = (
        f"(last >= responded_at OR first <= {_DEADLINE_EXPR}) IS TRUE AS on_time"
    )
    return daily_df.filter("responded_at IS NOT NULL").selectExpr(
        *attempts_df.columns, on_time_expr
    )


def stream_overdue_judgements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    as_of: datetime | None = None,
) -> DataFrame:
    """Find the answers to judge-graded cases that got no decided verdict within 24 hours.

    The stored table holds the answers without an on-time verdict; an on-time verdict that arrives
    late still deletes its row. Returns the answers whose deadline is before ``as_of``. Without
    ``as_of``, the input is treated as complete and every stored answer is overdue.
    """
    attempts_df = _stream_graded_attempts(
        spark, data_dir, pace, only="regime = 'judge'"
    )
    pending_df = attempts_df.filter("graded_by = 'pending'")
    verdicts_df = stream_table(spark, data_dir, "judge_verdicts", pace.files_per_batch)
    store = KeyedStore(spark, out_dir, _WAIT_COLUMNS, ["response_id"])
    timeliness_df = _compute_verdict_timeliness(
        pending_df.select(*_RESPONSE_COLUMNS, "responded_at"), verdicts_df
    )
    _upsert_stream(store, timeliness_df, pace, deleted="on_time")
    return (
        store.read()
        if as_of is None
        else store.read().filter(expr(_DEADLINE_EXPR) < as_of)
    )
