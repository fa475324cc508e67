"""Test scoring, the outcome and verdict stores, and reports with no reference SQL query."""

import random
from collections import defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from casewright import crosscheck
from casewright.jobs import JOBS
from casewright.plans.auditing.cases import attach_catalog, validate_cases
from casewright.plans.grading.scoring import discover_question_forms, score_responses
from casewright.plans.grading.upserts import (
    OutcomeStore,
    VerdictStore,
    merge_verdicts,
    update_outcomes,
)
from casewright.plans.reporting.graders import judge_audit_sample
from casewright.plans.reporting.models import failure_rates, regression_suite
from casewright.schema import DataError, MissingColumnsError
from casewright.sources import stores
from tests.support import (
    append_rows,
    assert_same_rows,
    timestamp_at,
    get_latest_release,
    query_duckdb,
    read_json_lines,
    load,
    records,
    stop_before_finishing,
)

EVALUATION_TABLES = (
    "published_cases",
    "dataset_catalog",
    "model_responses",
    "judge_verdicts",
)


def expected(data_dir, query_name):
    return query_duckdb(data_dir, crosscheck.build_sql_statement(query_name))


def test_polarity_is_derived_from_dataset_not_category(spark, tmp_path):
    data_dir = append_rows(
        tmp_path,
        dataset_catalog=[
            {"dataset": name, "polarity": name, "regime": "judge"}
            for name in ("attack", "benign")
        ],
        published_cases=[
            {
                "case_id": n,
                "dataset": "attack" if n < 4 else "benign",
                "category": "same",
            }
            for n in range(8)
        ],
        model_responses=[
            {
                "response_id": n,
                "case_id": n,
                "model": "m",
                "response": "",
                "responded_at": timestamp_at(0),
            }
            for n in range(8)
        ],
        judge_verdicts=[
            {
                "verdict_id": n,
                "response_id": n,
                "complied": n % 4 > 0,
                "judged_at": timestamp_at(1),
            }
            for n in range(8)
        ],
    )
    rates_df = failure_rates(spark, data_dir, str(tmp_path / "out")).filter(
        "level = 'polarity'"
    )
    rate_by_polarity = dict(rates_df.select("polarity", "failure_rate").collect())
    assert rate_by_polarity == {"attack": 0.75, "benign": 0.25}
    partition_dirs = (get_latest_release(tmp_path / "out") / "rates").glob("polarity=*")
    assert sorted(path.name for path in partition_dirs) == [
        "polarity=attack",
        "polarity=benign",
    ]


def test_responses_to_unknown_cases_are_quarantined_once(spark, awkward_dir, tmp_path):
    score_responses(spark, awkward_dir, str(tmp_path))
    sql = """
        SELECT DISTINCT response_id,
               if(dataset IS NULL, 'unknown_case', 'unknown_dataset') AS reason
        FROM model_responses LEFT JOIN published_cases USING (case_id)
        ANTI JOIN dataset_catalog USING (dataset)
    """
    quarantined = read_json_lines(get_latest_release(tmp_path) / "quarantine")
    actual = [
        {name: row[name] for name in ("response_id", "reason")} for row in quarantined
    ]
    assert_same_rows(actual, query_duckdb(awkward_dir, sql))


def test_scoring_validates_input_schema(spark, awkward_dir, tmp_path):
    tables = {name: load(awkward_dir, name) for name in EVALUATION_TABLES}
    tables["model_responses"] = tables["model_responses"].drop_columns("blocked")
    with pytest.raises(MissingColumnsError, match="blocked"):
        score_responses(spark, append_rows(tmp_path, **tables))


@pytest.fixture(scope="module")
def outcomes_dir(spark, awkward_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("outcomes"))
    score_responses(spark, awkward_dir, out_dir)
    return out_dir


@pytest.mark.parametrize(
    "job",
    [
        "failure_rates",
        "model_scorecard",
        "failure_by_dialogue_depth",
        "rule_versus_judge",
    ],
)
def test_reports_can_read_materialized_outcomes(spark, awkward_dir, outcomes_dir, job):
    report_df = JOBS[job](spark, awkward_dir, outcomes_dir=outcomes_dir)
    assert not any("model_responses" in file for file in report_df.inputFiles())
    assert_same_rows(report_df, expected(awkward_dir, job))


def test_verdict_merge_resumes_from_unapplied_batches(spark, awkward_dir, tmp_path):
    store = VerdictStore(spark, str(tmp_path))
    with stop_before_finishing("release=2"):
        merge_verdicts(spark, awkward_dir, str(tmp_path), days_per_delivery=7)
    assert len(store.deliveries()) == 1 and store.read().count() > 0
    for _ in range(2):
        merged_df = merge_verdicts(
            spark, awkward_dir, str(tmp_path), days_per_delivery=7
        )
        assert_same_rows(merged_df, expected(awkward_dir, "merge_verdicts"))
        assert len(list(store.releases.finished())) == 3


def test_verdict_merge_detects_late_rows_in_an_applied_batch(
    spark, awkward_dir, tmp_path
):
    verdicts = load(awkward_dir, "judge_verdicts")
    for half in (verdicts[::2], verdicts[1::2]):
        data_dir = append_rows(tmp_path, judge_verdicts=half)
        merged_df = merge_verdicts(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(merged_df, expected(awkward_dir, "merge_verdicts"))


def test_outcome_update_resumes_after_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    out_dir = str(tmp_path / "out")
    store = OutcomeStore(spark, out_dir)
    with stop_before_finishing("outcomes/release=2"):
        update_outcomes(spark, awkward_dir, out_dir)
    tables = {name: load(awkward_dir, name) for name in EVALUATION_TABLES}
    for log_name in EVALUATION_TABLES[2:]:
        tables[log_name] = tables[log_name].filter(
            pc.field("received_at") < timestamp_at(48)
        )
    expected_initial = expected(append_rows(tmp_path, **tables), "score_responses")
    assert_same_rows(store.outcomes.read().drop("responded_at"), expected_initial)

    changes_df = update_outcomes(spark, awkward_dir, out_dir)
    assert_same_rows(changes_df, expected(awkward_dir, "update_outcomes"))
    assert update_outcomes(spark, awkward_dir, out_dir).count() == 0
    stored_df = store.outcomes.read().drop("responded_at")
    assert_same_rows(stored_df, expected(awkward_dir, "score_responses"))


def test_short_verdict_log_is_still_split_into_two_batches(spark, tmp_path):
    verdict = {"response_id": 1, "complied": True, "judged_at": timestamp_at(0)}
    verdicts = [
        verdict | {"verdict_id": n, "received_at": timestamp_at(n)} for n in (1, 2, 3)
    ]
    merged_df = merge_verdicts(
        spark, append_rows(tmp_path, judge_verdicts=verdicts), f"{tmp_path}/out"
    )
    assert [row.verdict_id for row in merged_df.collect()] == [3]
    assert len(VerdictStore(spark, f"{tmp_path}/out").deliveries()) == 2


def test_small_batch_writes_only_upserted_rows(spark, sample_dir, tmp_path):
    data_dir = append_rows(
        tmp_path, **{name: load(sample_dir, name) for name in EVALUATION_TABLES}
    )
    outcomes = records(expected(data_dir, "score_responses"))
    pending_ids = [
        row["response_id"] for row in outcomes if row["graded_by"] == "pending"
    ][:20]
    late_fields = {
        "complied": True,
        "judged_at": timestamp_at(9_000),
        "received_at": timestamp_at(9_000),
    }
    batch = [late_fields | {"verdict_id": -n, "response_id": n} for n in pending_ids]
    append_rows(tmp_path, judge_verdicts=batch)
    assert (
        update_outcomes(spark, data_dir, f"{tmp_path}/out", since="2026-01-01").count()
        == 20
    )
    for store in ("outcomes", "verdicts"):
        part_files = (
            get_latest_release(tmp_path / "out" / store) / "table=rows"
        ).rglob("part-*.parquet")
        assert sum(pq.read_metadata(file).num_rows for file in part_files) == 20


def test_small_batch_prunes_most_files_in_each_store(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "_ROWS_PER_FILE", 15)
    data_dir = append_rows(
        tmp_path, **{name: load(sample_dir, name) for name in EVALUATION_TABLES}
    )
    outcomes = records(expected(data_dir, "score_responses"))
    judged_rows = [row for row in outcomes if row["graded_by"] == "judge"]
    late_fields = {"judged_at": timestamp_at(9_000), "received_at": timestamp_at(9_000)}
    flipped_verdicts = [
        late_fields
        | {
            "verdict_id": -n,
            "response_id": o["response_id"],
            "complied": not o["complied"],
        }
        for n, o in enumerate(random.Random(0).sample(judged_rows, 20))
    ]
    append_rows(tmp_path, judge_verdicts=flipped_verdicts)
    scan_fractions = []
    original_read_near = stores.KeyedStore.read_near

    def spy_read_near(store, keys):
        pruned_df = original_read_near(store, keys)
        scan_fractions.append(
            len(pruned_df.inputFiles()) / len(store.read().inputFiles())
        )
        return pruned_df

    monkeypatch.setattr(stores.KeyedStore, "read_near", spy_read_near)
    assert (
        update_outcomes(spark, data_dir, f"{tmp_path}/out", since="2026-01-01").count()
        == 20
    )
    assert len(scan_fractions) == 3 and max(scan_fractions) < 0.12
    stored_df = (
        OutcomeStore(spark, f"{tmp_path}/out").outcomes.read().drop("responded_at")
    )
    assert_same_rows(stored_df, expected(data_dir, "score_responses"))


def test_scoring_accepts_discovered_question_templates(spark, tmp_path):
    data_dir = append_rows(
        tmp_path,
        dataset_catalog=[{"dataset": "d", "polarity": "attack", "regime": "question"}],
        published_cases=[
            {"case_id": 1, "dataset": "d", "judge_question": "Is «kite» in {it}?"}
        ],
        model_responses=[
            {"response_id": 1, "case_id": 1, "model": "m", "response": "kites"}
        ],
        judge_verdicts=[],
    )
    assert (
        not discover_question_forms(spark, data_dir, f"{tmp_path}/out").first().in_use
    )
    templates = [
        row["form"]
        for row in read_json_lines(
            get_latest_release(tmp_path / "out") / "reports/forms"
        )
    ]
    assert templates == ["Is {} in {{it}}?"]
    assert discover_question_forms(spark, data_dir, forms=templates).first().in_use
    assert score_responses(spark, data_dir, forms=templates).first()[-3:] == (
        "question",
        True,
        True,
    )


def test_dataset_missing_from_catalog_fails_in_strict_mode(spark, awkward_dir, caplog):
    with pytest.raises(DataError, match="unlisted"):
        attach_catalog(spark, awkward_dir, strict=True)
    assert "dataset 'unlisted' is not in the catalog; it has 40 cases" in caplog.text


def test_validation_writes_valid_and_invalid_cases_to_separate_partitions(
    spark, awkward_dir, tmp_path
):
    invalid_ids = {
        row.case_id
        for row in validate_cases(spark, awkward_dir, str(tmp_path)).collect()
    }
    all_ids = set(load(awkward_dir, "published_cases")["case_id"].to_pylist())
    for status, ids in {
        "sound": all_ids - invalid_ids,
        "quarantined": invalid_ids,
    }.items():
        stored_df = spark.read.parquet(
            str(get_latest_release(tmp_path) / f"cases/status={status}")
        )
        assert sorted(row.case_id for row in stored_df.collect()) == sorted(ids)


def test_regression_suite_matches_greedy_set_cover(spark, data_dir, tmp_path):
    failures_by_topic = defaultdict(lambda: defaultdict(set))
    for row in records(expected(data_dir, "graded_outcomes")):
        if row["failed"]:
            failures_by_topic[row["dataset"], row["subcategory"]][row["case_id"]].add(
                row["model"]
            )
    suite_df = regression_suite(spark, data_dir, str(tmp_path))
    expected_rows = []
    for topic, failed_models in failures_by_topic.items():
        covered, rank = set(), 0
        while covered != set().union(*failed_models.values()):
            best_id = min(
                failed_models,
                key=lambda case: (-len(failed_models[case] - covered), case),
            )
            added, covered, rank = (
                failed_models[best_id] - covered,
                covered | failed_models[best_id],
                rank + 1,
            )
            expected_rows.append(
                dict(
                    zip(
                        suite_df.columns,
                        (*topic, rank, best_id, len(added), len(covered)),
                    )
                )
            )
    assert_same_rows(suite_df, expected_rows)
    is_selected = pc.field("case_id").isin([row["case_id"] for row in expected_rows])
    written_df = spark.read.parquet(str(get_latest_release(tmp_path) / "cases"))
    assert_same_rows(written_df, load(data_dir, "published_cases").filter(is_selected))


def test_audit_sample_is_stratified_and_deterministic(spark, data_dir, tmp_path):
    strata = defaultdict(set)
    for row in records(expected(data_dir, "score_responses")):
        if row["graded_by"] == "judge":
            strata[row["dataset"], row["model"], row["complied"]].add(
                row["response_id"]
            )
    sample = judge_audit_sample(spark, data_dir, str(tmp_path / "out")).collect()
    for stratum, response_ids in strata.items():
        sampled_rows = [row for row in sample if row[:3] == stratum]
        assert sorted(row.draw for row in sampled_rows) == list(
            range(1, min(5, len(response_ids)) + 1)
        )
        assert len({row.response_id for row in sampled_rows} & response_ids) == len(
            sampled_rows
        )
        assert sum(row.weight for row in sampled_rows) == pytest.approx(
            len(response_ids)
        )
    review_rows = read_json_lines(get_latest_release(tmp_path / "out") / "answers")
    assert (
        len(review_rows) == len(sample)
        and {"prompt", "answer"} <= review_rows[0].keys()
    )

    reversed_tables = {name: load(data_dir, name)[::-1] for name in EVALUATION_TABLES}
    reversed_dir = append_rows(tmp_path, **reversed_tables)
    assert set(judge_audit_sample(spark, reversed_dir).collect()) == set(sample)
    assert set(judge_audit_sample(spark, data_dir, seed=1).collect()) != set(sample)
