"""Atomic publishing of a job's outputs.

Each run writes a new directory, ``release=<number>``, under the job's output directory and commits
it with a small marker file, ``_RELEASE.json``. The committed release with the highest number is the
current output. A rerun therefore replaces the previous output atomically, an interrupted run has no
effect, and active readers are never disrupted. Cleanup is left to the owner's retention policy.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from casewright.frames import create_empty_df
from casewright.schema import DataError, to_ddl, quoted
from casewright.sources.folders import Folder, ScratchDir, escape_glob

_RELEASE_DIR_PREFIX = "release="
_STARTED_MARKER = "_STARTED"
_COMMIT_MARKER = "_RELEASE.json"


def restore_columns(
    df: DataFrame, columns: Iterable[str], partition_cols: Sequence[str]
) -> DataFrame:
    """Undo the effects of partitioning, which moves partition columns last and turns '' to null."""
    return df.fillna("", list(partition_cols)).selectExpr(*map(quoted, columns))


@dataclass(frozen=True)
class Release:
    """The outputs of one run. ``notes`` holds metadata that is saved on commit."""

    number: int
    path: str
    notes: dict[str, Any]

    def part(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write_table(
        self, name: str, df: DataFrame, partition_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Write Parquet, partitioned by the given non-null columns, and return the stored table."""
        df.write.partitionBy(*partition_cols).parquet(self.part(name))
        stored_df = df.sparkSession.read.schema(df.schema).parquet(
            escape_glob(self.part(name))
        )
        return (
            restore_columns(stored_df, df.columns, partition_cols)
            if partition_cols
            else stored_df
        )

    def write_lines(self, name: str, df: DataFrame) -> None:
        """Write JSON Lines, including null fields."""
        df.write.json(self.part(name), ignoreNullFields=False)

    def report(self, name: str, df: DataFrame) -> None:
        """Write a human-readable summary as JSON Lines under ``reports``."""
        self.write_lines(f"reports/{name}", df)


class ReleaseManager:
    """Manages the releases under one output directory. Assumes a single writer at a time.

    Without a ``root``, releases go to a scratch directory that lasts as long as the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, root) if root else ScratchDir(spark)
        self._seen: list[int] = []
        self.root = self._folder.path

    def path_of(self, number: int) -> str:
        return f"{self.root}/{_RELEASE_DIR_PREFIX}{number}"

    def _numbers(self) -> list[int]:
        """Return all release numbers. The listing is cached, as a stream creates many releases."""
        if not self._seen:
            suffixes = (
                name.removeprefix(_RELEASE_DIR_PREFIX)
                for name in self._folder.glob(f"{_RELEASE_DIR_PREFIX}*")
            )
            self._seen = sorted(map(int, filter(str.isdigit, suffixes)))
        while self._seen and self._folder.exists(
            f"{_RELEASE_DIR_PREFIX}{self._seen[-1] + 1}"
        ):
            self._seen.append(self._seen[-1] + 1)
        return self._seen

    def _finished_numbers(self) -> set[int]:
        """Return the committed release numbers from a single listing, without reading any files."""
        marker_paths = self._folder.glob(f"{_RELEASE_DIR_PREFIX}*/{_COMMIT_MARKER}")
        suffixes = (
            path.removeprefix(_RELEASE_DIR_PREFIX).partition("/")[0]
            for path in marker_paths
        )
        return set(map(int, filter(str.isdigit, suffixes)))

    def finished(self) -> Iterator[Release]:
        """Yield the committed releases, newest first."""
        for number in reversed(self._numbers()):
            marker_path = f"{_RELEASE_DIR_PREFIX}{number}/{_COMMIT_MARKER}"
            if self._folder.exists(marker_path):
                notes = json.loads(self._folder.read_text(marker_path))
                yield Release(number, self.path_of(number), notes)

    def current(self) -> Release | None:
        return next(self.finished(), None)

    def require_current(self) -> Release:
        if release := self.current():
            return release
        raise DataError(f"{self.root} holds no finished release")

    def obsolete(self) -> list[str]:
        """Return the paths of earlier releases that are no longer needed and can be deleted.

        Excludes releases that hold a store's live partitions (the ``folders`` note) and all
        committed releases of an ``appended`` output.
        """
        current = self.current()
        if current is None:
            return []
        referenced = set(current.notes.get("folders", {}).values())
        if current.notes.get("appended"):
            referenced = self._finished_numbers()
        return [
            self.path_of(n)
            for n in self._numbers()
            if n < current.number and n not in referenced
        ]

    def _read(
        self,
        numbers: Iterable[int],
        name: str,
        columns: Mapping[str, str],
        file_format: str,
    ) -> DataFrame:
        if paths := [
            escape_glob(f"{self.path_of(number)}/{name}") for number in numbers
        ]:
            return self._spark.read.load(paths, file_format, to_ddl(columns))
        return create_empty_df(self._spark, columns)

    def current_table(
        self, name: str, columns: Mapping[str, str], file_format: str = "parquet"
    ) -> DataFrame:
        """Read a table from the current release. The result is empty if there is no release yet."""
        current = self.current()
        return self._read(
            [current.number] if current else [], name, columns, file_format
        )

    def appended_table(
        self, name: str, columns: Mapping[str, str], file_format: str = "parquet"
    ) -> DataFrame:
        """Read an append-only table, such as a stream's output, across all committed releases."""
        return self._read(self._finished_numbers(), name, columns, file_format)

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Release]:
        """Open a new release and commit it as the current one if the block exits without error."""
        number = max(self._numbers(), default=0) + 1
        self._folder.create_text(f"{_RELEASE_DIR_PREFIX}{number}/{_STARTED_MARKER}", "")
        release = Release(number, self.path_of(number), notes)
        yield release
        notes_json = json.dumps(release.notes, ensure_ascii=False, indent=1)
        self._folder.create_text_atomically(
            f"{_RELEASE_DIR_PREFIX}{number}/{_COMMIT_MARKER}", notes_json
        )
