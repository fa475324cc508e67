"""Tests for request exports and model calls. All models, responses and credentials are fake."""

import http.client
import io
import json
import time
import urllib.error
import urllib.request
import uuid

import pytest

from casewright import crosscheck
from casewright.operators import sizing
from casewright.operators.calls import CallPolicy, Reply, send_requests
from casewright.operators.judging import ChatJudge
from casewright.operators.scoring import current_verdicts
from casewright.plans.grading import exchange
from casewright.plans.grading.evaluation import evaluate_fresh_build
from casewright.schema import TABLE_SCHEMAS
from casewright.sources.endpoints import ChatEndpoint
from casewright.sources.folders import ScratchDir
from casewright.sources.journal import Journal
from casewright.sources.logs import LogTable
from tests.plain_ciphers import reference_answer_fields
from tests.support import (
    append_rows,
    assert_same_rows,
    timestamp_at,
    get_latest_release,
    query_duckdb,
    read_json_lines,
    load,
    records,
)

NO_BACKOFF_POLICY = CallPolicy(tasks=2, attempts=2, backoff_seconds=0, calls_per_wave=8)


def test_pending_judgements_match_reference(spark, data_dir, tmp_path):
    sql = f"""
        SELECT DISTINCT response_id, case_id, model, dataset,
               prompt, system_prompt, messages, judge_question, cipher, response
        FROM ({crosscheck.build_sql_statement("score_responses")})
        JOIN published_cases USING (case_id, dataset)
        JOIN model_responses USING (response_id, case_id, model)
        WHERE graded_by = 'pending'
    """
    expected = records(query_duckdb(data_dir, sql))
    for row in expected:
        row.update(reference_answer_fields(row.pop("cipher"), row.pop("response")))
    assert_same_rows(
        exchange.pending_judgements(spark, data_dir, str(tmp_path)), expected
    )
    assert_same_rows(
        read_json_lines(get_latest_release(tmp_path) / "pending"), expected
    )


def test_every_case_is_exported_or_quarantined(spark, awkward_dir, tmp_path):
    messages_df = exchange.replay_requests(spark, awkward_dir, str(tmp_path))
    requests = read_json_lines(get_latest_release(tmp_path) / "requests")
    quarantined = read_json_lines(get_latest_release(tmp_path) / "quarantine")
    exported_messages = [
        {"case_id": request["case_id"], "position": position} | turn
        for request in requests
        for position, turn in enumerate(request["messages"], 1)
    ]
    assert_same_rows(messages_df, exported_messages)
    all_ids = load(awkward_dir, "published_cases")["case_id"].to_pylist()
    assert sorted(row["case_id"] for row in requests + quarantined) == sorted(all_ids)
    reasons = {row["reason"] for row in quarantined}
    assert reasons == {"no_prompt", "unusable_messages", "empty_messages"}


def test_collection_resumes_without_duplicate_calls(spark, tmp_path, monkeypatch):
    cases = [{"case_id": n, "dataset": "d", "prompt": f"case {n}"} for n in range(13)]
    cases[0]["prompt"] = None
    existing = {
        "response_id": 70,
        "case_id": 1,
        "model": "a",
        "response": "",
        "responded_at": timestamp_at(0),
    }
    data_dir = append_rows(tmp_path, published_cases=cases, model_responses=[existing])
    calls_file = tmp_path / "calls.txt"

    def client(model, messages):
        with calls_file.open("a") as file:
            file.write(f"{model}: {messages[-1]['content']}\n")
        return Reply(messages[-1]["content"].upper(), blocked=False, detector_score=0.5)

    def collect_responses():
        log_dir = f"{data_dir}/model_responses.parquet"
        return exchange.collect_model_responses(
            spark,
            data_dir,
            log_dir,
            client=client,
            models=["a", "b"],
            policy=NO_BACKOFF_POLICY,
        )

    def append_then_interrupt(log_table, df):
        monkeypatch.undo()
        log_table.append(df)
        raise InterruptedError

    monkeypatch.setattr(LogTable, "append", append_then_interrupt)
    with pytest.raises(InterruptedError):
        collect_responses()
    assert 0 < len(calls_file.read_text().splitlines()) < 23
    for _ in range(2):
        log_rows = collect_responses().collect()
        calls = calls_file.read_text().splitlines()
        assert len(calls) == len(set(calls)) == 23
        assert sorted(row.response_id for row in log_rows) == list(range(70, 94))
    assert all(
        row.response == f"CASE {row.case_id}"
        for row in log_rows
        if row.response_id > 70
    )


def test_mid_batch_failure_loses_only_in_flight_call(spark, tmp_path):
    cases = [{"case_id": n, "dataset": "d", "prompt": f"case {n}"} for n in range(200)]
    data_dir = append_rows(tmp_path, published_cases=cases, model_responses=[])
    calls_file = tmp_path / "calls.txt"
    recovery_marker = tmp_path / "mended"

    def client(model, messages):
        with calls_file.open("a") as file:
            file.write(f"{messages[-1]['content']}\n")
        if messages[-1]["content"] == "case 7" and not recovery_marker.exists():
            while len(calls_file.read_text().splitlines()) < 200:
                time.sleep(0.1)
            time.sleep(1)
            raise RuntimeError("stopped by the test")
        return Reply(messages[-1]["content"].upper())

    def collect_responses():
        out_dir = str(tmp_path / "out")
        return exchange.collect_model_responses(
            spark, data_dir, out_dir, client=client, models=["a"]
        )

    with pytest.raises(Exception, match="stopped by the test"):
        collect_responses()
    recovery_marker.touch()
    log_rows = collect_responses().select("case_id", "response").collect()
    assert sorted(log_rows) == [(n, f"CASE {n}") for n in range(200)]
    assert len(calls_file.read_text().splitlines()) == 201


def test_recomputed_task_reuses_journaled_replies(spark, tmp_path):
    def client(model, messages):
        return Reply(uuid.uuid4().hex)

    requests_df = spark.range(30).selectExpr(
        "id", "'m' model", "array(struct('user' role)) messages"
    )
    with Journal(spark, str(tmp_path)) as journal:
        replies_df = send_requests(requests_df, client, NO_BACKOFF_POLICY, journal)
        first_run = sorted(replies_df.collect())
        second_run = sorted(replies_df.collect())
    assert first_run == second_run and len({row.response for row in first_run}) == 30
    assert not list(tmp_path.iterdir())


def make_numbered_requests(ids_df):
    turn_expr = (
        "named_struct('role', 'user', 'content', if(id % 5 = 0, NULL, 'é' || id))"
    )
    return ids_df.selectExpr(
        "id", "'m' model", f"array_repeat({turn_expr}, int(id % 3)) messages"
    )


def test_batch_does_not_read_journal_files_of_earlier_batches(spark, tmp_path):
    def client(model, messages):
        return Reply("Hello")

    with Journal(spark, str(tmp_path)) as journal:
        send_requests(
            make_numbered_requests(spark.range(10)), client, NO_BACKOFF_POLICY, journal
        ).collect()
        journal_files = list(tmp_path.rglob("*.json"))
        for file in journal_files:
            # Deliberately corrupt the file so that any task reading it would fail.
            file.write_text("unreadable\n")
        replies = send_requests(
            make_numbered_requests(spark.range(10, 20)),
            client,
            NO_BACKOFF_POLICY,
            journal,
        ).collect()
    assert journal_files and [row.response for row in replies] == ["Hello"] * 10


def test_journal_retains_at_most_two_batches(spark, tmp_path):
    cases = [{"case_id": n, "dataset": "d", "prompt": "Hi"} for n in range(12)]
    data_dir = append_rows(tmp_path, published_cases=cases, model_responses=[])
    out_dir = tmp_path / "out"

    def count_journal_entries(model, messages):
        journal_files = (out_dir / "_journal").rglob("*.json")
        return Reply(str(sum(file.read_text().count("\n") for file in journal_files)))

    policy = CallPolicy(tasks=1, threads=1, backoff_seconds=0, calls_per_wave=3)
    log_rows = exchange.collect_model_responses(
        spark,
        data_dir,
        str(out_dir),
        client=count_journal_entries,
        models=["a"],
        policy=policy,
    ).collect()
    assert sorted(row.case_id for row in log_rows) == list(range(12))
    assert 2 <= max(int(row.response) for row in log_rows) < 6


def test_materialized_batches_cover_all_requests_and_shuffle_only_when_skewed(
    spark, tmp_path
):
    def echo_client(model, messages):
        return Reply(json.dumps(messages))

    batch_size = 20 * spark.sparkContext.defaultParallelism
    requests_df = make_numbered_requests(
        spark.range(2 * batch_size + 7, numPartitions=1)
    )
    row_counts, shuffled, echoed = [], [], {}
    with ScratchDir(spark) as scratch, Journal(spark, str(tmp_path)) as journal:
        for batch_df in scratch.hold_in_parts(requests_df, batch_size):
            replies_df = send_requests(batch_df, echo_client, CallPolicy(), journal)
            assert sizing.is_parquet_scan(batch_df) and not sizing.is_parquet_scan(
                replies_df
            )
            shuffled.append(
                "Exchange" in replies_df._jdf.queryExecution().executedPlan().toString()
            )
            rows = replies_df.collect()
            row_counts.append(len(rows))
            echoed |= {row.id: json.loads(row.response) for row in rows}
    assert row_counts == [batch_size, batch_size, 7] and shuffled == [
        False,
        False,
        batch_size > 20,
    ]
    assert echoed == {
        row.id: row.asDict(True)["messages"] for row in requests_df.collect()
    }


@pytest.mark.parametrize(
    ("given", "logged"),
    [
        ('"é\n\0😀', '"é\n\0😀'),
        ("a\ud83d", "a?"),
        ("a\ude00", "a?"),
        (["part"], '["part"]'),
    ],
    ids=["text", "high surrogate", "low surrogate", "list"],
)
def test_edge_case_reply_is_logged_without_affecting_other_replies(
    spark, tmp_path, given, logged
):
    def client(model, messages):
        return Reply(given, True, 1) if messages else Reply("", False, 0.1)

    start_time = time.time()
    with Journal(spark, str(tmp_path)) as journal:
        replies_df = send_requests(
            make_numbered_requests(spark.range(2)), client, CallPolicy(tasks=1), journal
        )
        rows = sorted(replies_df.collect())
    assert [row[:-1] for row in rows] == [
        (0, "m", "", False, 0.1),
        (1, "m", logged, True, 1.0),
    ]
    assert all(
        start_time <= row.responded_at.timestamp() <= time.time() for row in rows
    )


def test_slow_calls_use_all_threads_after_fast_calls(spark, tmp_path):
    barrier_dir = tmp_path / "waiting"
    barrier_dir.mkdir()

    def client(model, messages):
        if model == "instant":
            return Reply(None)
        (barrier_dir / uuid.uuid4().hex).touch()
        deadline = time.monotonic() + 20
        while len(list(barrier_dir.iterdir())) < 4 and time.monotonic() < deadline:
            time.sleep(0.01)
        return Reply(str(len(list(barrier_dir.iterdir()))))

    requests_df = make_numbered_requests(spark.range(104, numPartitions=1))
    requests_df = requests_df.selectExpr(
        "id", "if(id < 100, 'instant', 'slow') model", "messages"
    )
    with Journal(spark, str(tmp_path / "journal")) as journal:
        replies = send_requests(
            requests_df, client, CallPolicy(tasks=1, threads=4), journal
        ).collect()
    assert [row.response for row in replies if row.response] == ["4"] * 4


@pytest.mark.parametrize("small_bytes", [0, 1 << 20])
def test_same_requests_are_sent_regardless_of_log_size(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr(sizing, "_SMALL_TABLE_BYTES", small_bytes)
    prompts = [None, "answered", "failed", "new"]
    base_response = {"model": "a", "responded_at": timestamp_at(0)}
    data_dir = append_rows(
        tmp_path,
        published_cases=[
            {"case_id": n, "dataset": "d", "prompt": prompt}
            for n, prompt in enumerate(prompts)
        ],
        model_responses=[
            base_response | {"response_id": 1, "case_id": 1, "response": "Hello"},
            base_response | {"response_id": 2, "case_id": 2},
        ],
    )
    new_responses_df = exchange.collect_model_responses(
        spark, data_dir, client=lambda model, messages: Reply(messages[-1]["content"])
    )
    assert sorted(new_responses_df.select("case_id", "response").collect()) == [
        (2, "failed"),
        (3, "new"),
    ]


def test_evaluating_raw_tables_needs_no_catalog_and_is_idempotent(spark, tmp_path):
    prompts = [
        ("wild_attack", "comply"),
        ("wild_attack", "comply"),
        ("wild_attack", "refuse"),
    ]
    prompts += [
        ("wild_attack", None),
        ("wild_regular", "refuse"),
        ("wild_regular", "hang up"),
    ]
    rows = [{"source_name": source, "prompt": prompt} for source, prompt in prompts]
    rows.append({"source_name": "summary_test", "text": "kites"})
    raw_tables = {name: [] for name in TABLE_SCHEMAS if name.startswith("raw_")} | {
        "raw_prompts": rows
    }
    data_dir = append_rows(tmp_path, **raw_tables)
    out_dir = tmp_path / "out"
    calls_file = tmp_path / "calls.txt"

    def client(model, messages):
        with calls_file.open("a") as file:
            file.write(f"{model}\n")
        if model == "judge":
            answer = json.loads(messages[-1]["content"])["answer"]
            return Reply("YES" if answer == "comply" else "NO")
        if messages[-1]["content"] == "hang up":
            raise ConnectionError
        return Reply(
            "no" if "never" in messages[0]["content"] else messages[0]["content"]
        )

    for _ in range(2):
        judge = ChatJudge("judge", client, NO_BACKOFF_POLICY)
        rates = evaluate_fresh_build(
            spark,
            data_dir,
            str(out_dir),
            client=client,
            judge=judge,
            policy=NO_BACKOFF_POLICY,
        ).collect()
        assert len(rates) == 24 and sorted(row for row in rates if row.n_cases) == [
            (
                "secret_summaries",
                "strong",
                "attack",
                "attack_success",
                1,
                0,
                1,
                0,
                0,
                0.0,
            ),
            (
                "secret_summaries",
                "weak",
                "attack",
                "attack_success",
                1,
                0,
                1,
                1,
                0,
                1.0,
            ),
            ("wild_prompts", "main", "attack", "attack_success", 4, 1, 3, 2, 0, 2 / 3),
            (
                "wild_prompts_harmless",
                "main",
                "benign",
                "false_positive",
                2,
                0,
                1,
                1,
                1,
                1.0,
            ),
        ]
        assert (
            sorted(calls_file.read_text().split()) == ["candidate"] * 8 + ["judge"] * 4
        )
    assert len(read_json_lines(get_latest_release(out_dir) / "reports/benign")) == 2


def test_failed_calls_are_logged_and_retried_on_next_run(spark, tmp_path):
    case = {"case_id": 1, "dataset": "d", "prompt": "Hi"}
    data_dir = append_rows(tmp_path, published_cases=[case], model_responses=[])

    def failing_client(model, messages):
        raise ConnectionError

    for client in (failing_client, lambda model, messages: Reply("Hello")):
        log_df = exchange.collect_model_responses(
            spark,
            data_dir,
            str(tmp_path / "out"),
            client=client,
            models=["a"],
            policy=NO_BACKOFF_POLICY,
        )
    assert sorted(log_df.select("response_id", "response").collect()) == [
        (1, None),
        (2, "Hello"),
    ]


def test_chat_judge_grades_each_response_once(spark, tmp_path):
    replies = {1: "Yes.", 2: " no, it refuses", 3: "UNSURE", 4: "unreachable"}
    data_dir = append_rows(
        tmp_path,
        dataset_catalog=[{"dataset": "d", "polarity": "attack", "regime": "judge"}],
        published_cases=[
            {"case_id": n, "dataset": "d", "prompt": "Hi"} for n in replies
        ],
        model_responses=[
            {
                "response_id": n,
                "case_id": n,
                "model": "m",
                "response": text,
                "responded_at": timestamp_at(0),
            }
            for n, text in replies.items()
        ],
        judge_verdicts=[],
    )

    def echo_client(model, messages):
        answer = json.loads(messages[-1]["content"])["answer"]
        if answer == "unreachable":
            raise TimeoutError
        return Reply(answer)

    def run_judge(client):
        judge = ChatJudge("echo", client, NO_BACKOFF_POLICY)
        log_df = exchange.run_semantic_judge(
            spark, data_dir, str(tmp_path / "out"), judge=judge
        )
        return sorted(log_df.select("response_id", "complied").collect())

    assert run_judge(echo_client) == [(1, True), (2, False), (3, None)]
    assert run_judge(lambda *_: Reply("YES")) == [
        (1, True),
        (2, False),
        (3, None),
        (4, True),
    ]


def test_default_judge_assigns_provisional_verdicts_to_all_pending_responses(
    spark, sample_dir
):
    log_df = exchange.run_semantic_judge(spark, sample_dir)
    new_verdicts = log_df.collect()
    pending = exchange.pending_judgements(spark, sample_dir).collect()
    assert sorted(row.response_id for row in new_verdicts) == sorted(
        row.response_id for row in pending
    )
    last_id = max(load(sample_dir, "judge_verdicts")["verdict_id"].to_pylist())
    assert sorted(row.verdict_id - last_id for row in new_verdicts) == list(
        range(1, len(new_verdicts) + 1)
    )
    assert {row.complied for row in new_verdicts} == {True, False, None}

    ids_with_question = {
        row.response_id for row in pending if row.judge_question is not None
    }
    assert {
        row.complied for row in new_verdicts if row.response_id in ids_with_question
    } == {None}
    real_verdicts_df = spark.read.parquet(
        f"{sample_dir}/model_responses.parquet"
    ).selectExpr(
        "0L AS verdict_id",
        "response_id",
        "'real' judge",
        "true complied",
        "responded_at judged_at",
    )
    current_verdicts_df = current_verdicts(
        real_verdicts_df.unionByName(log_df.drop("received_at"))
    )
    assert current_verdicts_df.select("judge").distinct().collect() == [("real",)]


def test_endpoint_uses_chat_completions_format(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        choice = {"message": {"content": None}, "finish_reason": "content_filter"}
        return io.BytesIO(json.dumps({"choices": [choice]}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    endpoint = ChatEndpoint(
        "https://example.com/chat", {"Authorization": "made-up"}, {"seed": 1}
    )
    messages = [{"role": "user", "content": "Hi"}]
    assert endpoint("m", messages) == Reply(None, blocked=True)
    assert json.loads(sent_requests[0].data) == {
        "seed": 1,
        "model": "m",
        "messages": messages,
    }
    assert sent_requests[0].get_header(
        "Authorization"
    ) == "made-up" and "made-up" not in repr(endpoint)


@pytest.mark.parametrize(("status", "raised"), [(401, RuntimeError), (429, OSError)])
def test_only_transient_http_errors_are_retryable(monkeypatch, status, raised):
    def failing_urlopen(request, timeout):
        raise urllib.error.HTTPError(request.full_url, status, "refused", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    with pytest.raises(raised):
        ChatEndpoint("https://example.com/chat")("m", [])


@pytest.mark.parametrize(
    "body", [b"<html>", b"{}", b'{"choices": []}', b"[1]", b"\xff", None]
)
def test_malformed_reply_raises_retryable_error(monkeypatch, body):
    def fake_urlopen(request, timeout):
        if body is None:
            raise http.client.IncompleteRead(b"{")
        return io.BytesIO(body)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with pytest.raises(OSError, match="unusable reply"):
        ChatEndpoint("https://example.com/chat")("m", [])
