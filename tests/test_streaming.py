"""Tests that streaming jobs match batch results regardless of arrival order, batching and restarts."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from casewright import crosscheck
from casewright.jobs import JOBS
from casewright.streaming.runner import TriggerConfig
from tests.plain_ciphers import reference_answer_fields
from tests.support import (
    append_rows,
    assert_same_rows,
    timestamp_at,
    read_csv_records,
    query_duckdb,
    read_json_lines,
    load,
    records,
    stop_before_finishing,
)

STREAMED_TABLES = {
    "stream_multi_turn_cases": ["raw_dialogues"],
    "stream_language_outputs": ["raw_injections"],
    "stream_secret_leaks": ["model_responses"],
    "stream_judge_queue": ["model_responses"],
    "stream_failure_rates": ["model_responses", "judge_verdicts"],
    "stream_overdue_judgements": ["model_responses", "judge_verdicts"],
}


def expected_rows(data_dir, job):
    if job != "stream_judge_queue":
        return query_duckdb(data_dir, crosscheck.build_sql_statement(job))
    sql = f"""SELECT response_id, case_id, model, dataset, judge_question, cipher, response
              FROM ({crosscheck.build_sql_statement("graded_attempts")}) WHERE rule IS NULL"""
    queue = records(query_duckdb(data_dir, sql))
    for row in queue:
        row.update(reference_answer_fields(row.pop("cipher"), row.pop("response")))
    return queue


def list_committed_releases(output_dir):
    return [manifest.parent for manifest in output_dir.glob("release=*/_RELEASE.json")]


def delete_last_checkpoint_commit(output_dir):
    """Simulate a crash between publishing the last batch and committing it to the checkpoint."""
    (commits_dir,) = output_dir.rglob("_checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_output_is_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, job
):
    static_tables = {
        name: load(awkward_dir, name) for name in ("published_cases", "dataset_catalog")
    }
    data_dir = append_rows(tmp_path, **static_tables)
    output_dir = tmp_path / "out"

    def append_shard(shard_index):
        for name in STREAMED_TABLES[job]:
            table = load(awkward_dir, name)
            shuffled_indices = Random(0).sample(range(table.num_rows), table.num_rows)
            append_rows(
                tmp_path, **{name: table.take(shuffled_indices[shard_index::3])}
            )

    def run_job():
        return JOBS[job](
            spark, data_dir, str(output_dir), TriggerConfig(files_per_batch=1)
        )

    append_shard(0)
    append_shard(1)
    with stop_before_finishing("outcomes/release=2" if "rates" in job else "release=2"):
        run_job()
    run_job()
    delete_last_checkpoint_commit(output_dir)
    append_shard(2)
    result_df = run_job()
    assert_same_rows(result_df, expected_rows(awkward_dir, job))

    if job == "stream_language_outputs":
        csv_row_counts = Counter()
        for release in list_committed_releases(output_dir):
            for partition_dir in release.rglob("variant=*"):
                csv_row_counts[partition_dir.name.removeprefix("variant=")] += len(
                    read_csv_records(partition_dir)
                )
        assert csv_row_counts == dict(result_df.select("variant", "n_rows").collect())


def test_judge_queue_matches_reference_on_sample_tables(spark, sample_dir, tmp_path):
    queue_df = JOBS["stream_judge_queue"](spark, sample_dir, str(tmp_path))
    assert_same_rows(queue_df, expected_rows(sample_dir, "stream_judge_queue"))
    (release,) = list_committed_releases(tmp_path)
    reasons = {row["reason"] for row in read_json_lines(release / "quarantine")}
    assert reasons == {"unknown_case", "unknown_dataset"}


def test_response_is_overdue_after_24_hours_until_on_time_verdict_arrives(
    spark, tmp_path
):
    data_dir = append_rows(
        tmp_path,
        dataset_catalog=[{"dataset": "d", "polarity": "attack", "regime": "judge"}],
        published_cases=[{"case_id": 1, "dataset": "d"}],
        model_responses=[
            {
                "response_id": 5,
                "case_id": 1,
                "model": "m",
                "response": "",
                "responded_at": timestamp_at(3),
            }
        ],
        judge_verdicts=[],
    )

    def count_overdue(as_of_hours):
        output_dir = str(tmp_path / "out")
        return JOBS["stream_overdue_judgements"](
            spark, data_dir, output_dir, as_of=timestamp_at(as_of_hours)
        ).count()

    assert (count_overdue(26), count_overdue(28)) == (0, 1)
    verdict = {
        "verdict_id": 1,
        "response_id": 5,
        "complied": False,
        "judged_at": timestamp_at(27),
    }
    append_rows(tmp_path, judge_verdicts=[verdict | {"received_at": timestamp_at(500)}])
    assert count_overdue(600) == 0


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    # A synthetic conversation that is appended twice.
    rows = [{"file_name": "a.json", "line": '[{"role":"user","content":"Hi"}]'}]
    job = JOBS["stream_multi_turn_cases"]
    output_dir = tmp_path / "out"
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job,
            spark,
            str(tmp_path),
            str(output_dir),
            TriggerConfig(every="100 milliseconds"),
        )
        try:
            for n_releases in (1, 2):
                append_rows(tmp_path, raw_dialogues=rows)
                deadline = time.monotonic() + 120
                while len(list_committed_releases(output_dir)) < n_releases:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 2
