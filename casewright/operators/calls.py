"""Send chat requests to a model from Spark executors."""

import json
import logging
import threading
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise
from json.encoder import encode_basestring_ascii as json_string

import pyarrow as pa
from pyarrow import json as arrow_json
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, from_json, sha2, struct, to_json

from casewright.operators.sizing import is_evenly_partitioned
from casewright.sources.journal import Journal, TaskJournal

log = logging.getLogger(__name__)

# Calls faster than this are assumed not to involve network I/O.
_FAST_CALL_SECONDS = 0.0002
_STANDBY_SECONDS = 0.05
_REPLY_SCHEMA = (
    "response string, blocked boolean, detector_score double, responded_at timestamp"
)
_REPLY_ARROW_SCHEMA = pa.schema(
    {
        "response": pa.string(),
        "blocked": pa.bool_(),
        "detector_score": pa.float64(),
        "responded_at": pa.timestamp("us", "UTC"),
    }
)


@dataclass(frozen=True)
class Reply:
    """A model's response and the result of its input filter, if it has one."""

    response: str | None
    blocked: bool | None = None
    detector_score: float | None = None


# Takes a model name and a list of {"role", "content"} turns. Must be picklable and thread-safe.
ChatClient = Callable[[str, list[dict]], Reply]


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, retry and batching settings for calls to an endpoint.

    Attributes:
        tasks: Number of concurrent Spark tasks; defaults to one per core.
        threads: Number of concurrent calls per task.
        attempts: Maximum attempts for a call that raises ``OSError``. Other errors fail the job.
        backoff_seconds: Delay before the first retry; doubles with each further retry.
        calls_per_wave: Number of calls whose replies are appended to the log in one batch.
    """

    tasks: int | None = None
    threads: int = 8
    attempts: int = 3
    backoff_seconds: float = 1.0
    calls_per_wave: int = 500_000


def _call_with_retries(
    client: ChatClient, policy: CallPolicy, model: str, messages: list[dict]
) -> Reply:
    for attempt in range(policy.attempts):
        if attempt:
            time.sleep(policy.backoff_seconds * 2 ** (attempt - 1))
        try:
            return client(model, messages)
        except OSError as error:
            log.warning("call %d to %s failed: %s", attempt + 1, model, error)
    return Reply(None)


def _serialize_reply(reply: Reply) -> str:
    """Serialize the reply's non-null fields and the current timestamp as JSON."""
    fields = ""
    for name, value in vars(reply).items():
        if value is not None:
            encoded = (
                json_string(value) if isinstance(value, str) else json.dumps(value)
            )
            fields += f'"{name}": {encoded}, '
    return f'{{{fields}"responded_at": "{datetime.now(UTC).isoformat()}"}}'


def _parse_replies(results: list[str]) -> tuple[pa.Array, pa.Array]:
    """Parse a batch of JSON results and return the parsed replies and any unparsed results.

    Arrow rejects type mismatches and unpaired surrogates. Such batches fall back to Spark's
    parser, which is lenient but several times slower.
    """
    json_lines = "\n".join(results).encode()
    read_options = arrow_json.ReadOptions(
        use_threads=False, block_size=len(json_lines) + 1
    )
    parse_options = arrow_json.ParseOptions(
        _REPLY_ARROW_SCHEMA, unexpected_field_behavior="ignore"
    )
    try:
        replies = arrow_json.read_json(
            pa.BufferReader(json_lines), read_options, parse_options
        )
        replies.validate(full=True)
    except pa.ArrowInvalid:
        return pa.nulls(len(results), pa.struct(_REPLY_ARROW_SCHEMA)), pa.array(
            results, pa.string()
        )
    return replies.to_struct_array().combine_chunks(), pa.nulls(
        len(results), pa.string()
    )


def _column_to_pylist(column: pa.Array) -> list:
    """Convert like ``to_pylist``, with vectorized paths for strings and lists of turns."""
    if pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_list(column.type) and not column.null_count:
        items = _column_to_pylist(column.flatten())
        offsets = column.offsets.to_numpy()
        return [
            items[start:end] for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    if pa.types.is_struct(column.type) and not column.null_count:
        names = [field.name for field in column.type]
        return [
            dict(zip(names, values))
            for values in zip(*map(_column_to_pylist, column.flatten()))
        ]
    return column.to_pylist()


def _process_batch(
    batch: pa.RecordBatch,
    client: ChatClient,
    policy: CallPolicy,
    task_journal: TaskJournal,
    pool: ThreadPoolExecutor,
) -> list[str]:
    """Return the result of each request, calling the model only if no journal already has it."""
    keys, models, messages = (
        _column_to_pylist(batch[name]) for name in ("key", "model", "messages")
    )
    results = [
        result or task_journal.get(key)
        for key, result in zip(keys, _column_to_pylist(batch["result"]))
    ]
    pending = deque(index for index, result in enumerate(results) if result is None)
    done = threading.Event()

    def run_worker(worker_id: int) -> None:
        try:
            while True:
                try:
                    index = pending.popleft()
                except IndexError:
                    return
                start_time = time.perf_counter()
                reply = _call_with_retries(
                    client, policy, models[index], messages[index]
                )
                is_fast_call = time.perf_counter() - start_time < _FAST_CALL_SECONDS
                results[index] = _serialize_reply(reply)
                task_journal.record(keys[index], results[index])
                # When calls do not block on I/O, extra threads only add GIL contention.
                if is_fast_call and worker_id:
                    done.wait(_STANDBY_SECONDS)
        finally:
            pending.clear()
            done.set()

    list(pool.map(run_worker, range(policy.threads)))
    return results


def send_requests(
    requests: DataFrame, client: ChatClient, policy: CallPolicy, journal: Journal
) -> DataFrame:
    """Send each row's ``messages`` to its ``model`` and replace them with the reply columns.

    A call that exhausts its retries gives a null ``response``. Every reply is written to the
    journal as it arrives, so task retries and job restarts do not repeat completed calls. Unless
    the job is resuming, requests that are already evenly partitioned are not shuffled.
    """
    journal_dir = journal.new_section()

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(TaskJournal(journal_dir)) as task_journal, ThreadPoolExecutor(
            policy.threads
        ) as pool:
            for batch in batches:
                replies, unparsed = _parse_replies(
                    _process_batch(batch, client, policy, task_journal, pool)
                )
                passthrough = batch.drop_columns(["key", "result", "messages"])
                yield passthrough.append_column("result", unparsed).append_column(
                    "reply", replies
                )

    keyed = requests.withColumn("key", sha2(to_json(struct("*")), 256))
    keyed = keyed.join(journal.left_over(), "key", "left")
    n_tasks = policy.tasks or requests.sparkSession.sparkContext.defaultParallelism
    if journal.resumes or not is_evenly_partitioned(requests, n_tasks):
        keyed = keyed.repartition(n_tasks, "key")
    output_template = keyed.drop("key", "messages").selectExpr(
        "*", f"CAST(NULL AS struct<{_REPLY_SCHEMA}>) reply"
    )
    responses = keyed.mapInArrow(send_partition, output_template.schema)
    responses = responses.withColumn(
        "reply", coalesce("reply", from_json("result", _REPLY_SCHEMA))
    )
    return responses.select("*", "reply.*").drop("result", "reply")
