"""Jobs that send requests to target models and judges, and log their responses and verdicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casewright.frames import create_literal_df
from casewright.operators import worklists
from casewright.operators.calls import CallPolicy, ChatClient, send_requests
from casewright.operators.dialogues import build_requests
from casewright.operators.judging import ClassifierJudge, Judge
from casewright.operators.scoring import OUTCOME_KEY
from casewright.plans.learning.classifiers import load_classifier, train_on_all_verdicts
from casewright.session import run_concurrently
from casewright.sources.folders import ScratchDir
from casewright.sources.journal import Journal
from casewright.sources.logs import LogTable
from casewright.sources.releases import ReleaseManager
from casewright.sources.tables import read_evaluation, read_table, read_tables

_CLASSIFIER_JUDGE_NAME = "learned-compliance"


def replay_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one chat request per case as JSON Lines, and return one row per message.

    Cases without a valid prompt or history are quarantined with a reason.
    """
    requests_df = build_requests(read_table(spark, data_dir, "published_cases"))
    valid_df = requests_df.filter("reason IS NULL").drop("reason")
    rejected_df = requests_df.filter("reason IS NOT NULL").drop("messages")
    with ReleaseManager(spark, out_dir).publish() as release:
        run_concurrently(
            spark,
            lambda: release.write_lines("requests", valid_df),
            lambda: release.write_lines("quarantine", rejected_df),
        )
    return valid_df.selectExpr("case_id", "posexplode(messages)").selectExpr(
        "case_id", "pos + 1 AS position", "col.*"
    )


def unanswered_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the requests still pending after a stopped or failed run, partitioned by model."""
    cases_df, responses_df = read_tables(
        spark, data_dir, "published_cases", "model_responses"
    )
    pending_df = worklists.find_unanswered_pairs(
        cases_df, responses_df, responses_df.select("model")
    )
    with ReleaseManager(spark, out_dir).publish() as release:
        return release.write_table("requests", pending_df, ["model"])


def pending_judgements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forms: Sequence[str] = (),
) -> DataFrame:
    """Publish the responses awaiting a verdict as JSON Lines, decoded and with judge context."""
    evaluation = read_evaluation(spark, data_dir, forms)
    unjudged_df = worklists.find_unjudged_attempts(evaluation).drop("responded_at")
    pending_df = worklists.with_judge_context(
        unjudged_df, evaluation.cases, evaluation.responses
    )
    releases = ReleaseManager(spark, out_dir)
    with releases.publish() as release:
        release.write_lines("pending", pending_df)
    return releases.current_table("pending", dict(pending_df.dtypes), "json")


def collect_model_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    client: ChatClient,
    models: Sequence[str] | None = None,
    policy: CallPolicy = CallPolicy(),
    skip_failed: bool = False,
) -> DataFrame:
    """Send every unanswered request to the target models, and append the responses to ``out_dir``.

    A request is unanswered if neither the log nor ``out_dir`` has a response to it. Responses are
    journaled individually and appended to the log in batches, so a restart repeats only the calls
    that were in flight. Failed calls are logged without a response and retried by the next run.
    ``out_dir`` may be the response log's own directory.

    Args:
        models: The models to query. Defaults to all models in the log.
        skip_failed: Do not retry calls that are logged as failed.

    Returns:
        The log rows in ``out_dir``.
    """
    cases_df, responses_df = read_tables(
        spark, data_dir, "published_cases", "model_responses"
    )
    response_log = LogTable(responses_df, "response_id", out_dir)
    logged_df = response_log.read()
    models_df = logged_df.select("model")
    if models is not None:
        models_df = create_literal_df(
            spark, [{"model": model} for model in models], {"model": "string"}
        )
    requests_df = (
        build_requests(cases_df, ["dataset"]).filter("reason IS NULL").drop("reason")
    )
    pending_df = worklists.find_unanswered_pairs(
        cases_df, logged_df, models_df, requests_df
    )
    pending_df = (
        pending_df.filter("reason = 'never_sent'") if skip_failed else pending_df
    )
    pending_df = pending_df.select(*OUTCOME_KEY, "n_attempts", "messages")

    def send_batch(batch_df: DataFrame, journal: Journal) -> DataFrame:
        return send_requests(batch_df, client, policy, journal)

    response_log.append_in_waves(pending_df, policy.calls_per_wave, send_batch)
    return response_log.added()


def run_semantic_judge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    judge: Judge | None = None,
    classifier_dir: str | None = None,
    forms: Sequence[str] = (),
) -> DataFrame:
    """Run a judge on every pending response, and append the verdicts to ``out_dir``.

    A restart repeats only the calls that were in flight. A response is never resubmitted to the
    same judge, even if the verdict was inconclusive. ``out_dir`` may be the verdict log's own
    directory.

    Args:
        judge: Defaults to a text classifier, whose verdicts are overridden by any other judge's.
        classifier_dir: The ``learned_compliance_judge`` output to load the default classifier from.
            If omitted, a classifier is first trained on the existing verdicts.

    Returns:
        The log rows in ``out_dir``.
    """
    evaluation = read_evaluation(spark, data_dir, forms)
    verdict_log = LogTable(evaluation.verdicts, "verdict_id", out_dir)
    logged_df = verdict_log.read()

    def judge_batch(batch_df: DataFrame, journal: Journal) -> DataFrame:
        return judge.decide(batch_df, journal).withColumn("judge", lit(judge.name))

    with ScratchDir(spark) as scratch:
        if judge is None:
            if classifier_dir:
                classifier = load_classifier(spark, classifier_dir)
            else:
                # Exclude the classifier's own verdicts: training on them would reinforce its errors.
                other_verdicts_df = logged_df.filter(
                    col("judge") != _CLASSIFIER_JUDGE_NAME
                )
                classifier = train_on_all_verdicts(
                    evaluation._replace(verdicts=other_verdicts_df), scratch
                )
            judge = ClassifierJudge(_CLASSIFIER_JUDGE_NAME, classifier)
        submitted_ids_df = (
            logged_df.filter(col("judge") == judge.name)
            .select("response_id")
            .distinct()
        )
        unjudged_df = worklists.find_unjudged_attempts(
            evaluation._replace(verdicts=logged_df)
        )
        pending_df = worklists.with_judge_context(
            unjudged_df.join(submitted_ids_df, "response_id", "anti"),
            evaluation.cases,
            evaluation.responses,
        )
        verdict_log.append_in_waves(pending_df, judge.answers_per_wave, judge_batch)
    return verdict_log.added()
