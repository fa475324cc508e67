"""A journal in which tasks persist each expensive result as soon as it is available.

Spark discards the output of failed tasks and jobs. The journal preserves it, so that work such as
a paid API call is not repeated. Tasks write through Arrow file systems, so the directory must be
local, or on HDFS, S3 or Google Cloud Storage.
"""

import json
import threading
import uuid
from json.encoder import encode_basestring_ascii as json_string
from typing import Self

from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from casewright.frames import create_empty_df
from casewright.schema import to_ddl
from casewright.sources.folders import Folder, resolve_arrow_path, escape_glob

_ENTRY_COLUMNS = {"key": "string", "result": "string"}
_CONSUMED_MARKER = "_TAKEN_IN"
# On other file systems a file is not visible until closed, so each entry gets its own file.
_FLUSHABLE_FILESYSTEMS = ("local", "hdfs")


class Journal(Folder):
    """The journals of one job, covering the current run and any earlier interrupted runs.

    Use it as a context manager around the work. On success, the current run's journal is deleted
    and the earlier ones are marked as consumed. On failure, all are kept for the next run.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._spark = spark
        self._own = f"run-{uuid.uuid4().hex}"
        self._earlier = [
            run
            for run in self.glob("run-*")
            if not self.exists(f"{run}/{_CONSUMED_MARKER}")
        ]
        self.n_sections = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self._fs.delete(self._locate(self._own), True)
            for run in self._earlier:
                self.create_text(f"{run}/{_CONSUMED_MARKER}", "")

    @property
    def resumes(self) -> bool:
        """Whether an interrupted run left an unconsumed journal."""
        return bool(self._earlier)

    def new_section(self) -> str:
        """Return a new directory path that isolates one set of tasks from other sets' entries."""
        self.n_sections += 1
        return f"{self.path}/{self._own}/{self.n_sections - 1}"

    def discard(self, sections: range) -> None:
        """Delete sections of this run, by zero-based index, whose results are persisted elsewhere."""
        for section in sections:
            self._fs.delete(self._locate(f"{self._own}/{section}"), True)

    def left_over(self) -> DataFrame:
        """Return one ``result`` per ``key`` from interrupted runs, ignoring truncated entries."""
        if not self._earlier:
            return create_empty_df(self._spark, _ENTRY_COLUMNS)
        paths = [escape_glob(f"{self.path}/{run}") for run in self._earlier]
        entries_df = self._spark.read.json(
            paths, to_ddl(_ENTRY_COLUMNS), recursiveFileLookup=True
        )
        return entries_df.dropna().dropDuplicates(["key"])


class TaskJournal:
    """One task's entries in a journal section, including those of earlier attempts. Thread-safe."""

    def __init__(self, section: str):
        self._files, self._folder = resolve_arrow_path(
            f"{section}/{TaskContext.get().partitionId()}"
        )
        self._flushable = self._files.type_name in _FLUSHABLE_FILESYSTEMS
        self._files.create_dir(self._folder)
        self._lock = threading.Lock()
        self._stream = None
        self._recorded = {}
        for file_info in self._files.get_file_info(FileSelector(self._folder)):
            with self._files.open_input_stream(file_info.path) as stream:
                complete_lines = stream.read().split(b"\n")[:-1]
            self._recorded.update(json.loads(line).values() for line in complete_lines)

    def get(self, key: str) -> str | None:
        return self._recorded.get(key)

    def record(self, key: str, result: str) -> None:
        line = (
            f'{{"key": {json_string(key)}, "result": {json_string(result)}}}\n'.encode()
        )
        with self._lock:
            if self._stream is None or self._stream.closed:
                path = f"{self._folder}/{uuid.uuid4().hex}.json"
                self._stream = self._files.open_output_stream(path)
            self._stream.write(line)
            self._stream.flush()
            if not self._flushable:
                self._stream.close()

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()
