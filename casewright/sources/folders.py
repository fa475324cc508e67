"""Small-file I/O and scratch directories on any file system Spark is configured for."""

import re
import uuid
from collections.abc import Iterator
from typing import Self
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from casewright.session import is_local, unless_set

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def escape_glob(path: str) -> str:
    """Escape glob characters, which Spark's readers would otherwise expand."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified :class:`Folder` path to an Arrow file system and path for use in tasks."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


class Folder:
    """A directory on local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def _locate(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def has_folder(self, name: str) -> bool:
        return (
            self.exists(name)
            and self._fs.getFileStatus(self._locate(name)).isDirectory()
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files at or below ``name``."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted entries matching ``pattern``; empty if the directory does not exist."""
        matches = self._fs.globStatus(
            self._to_path(f"{escape_glob(self.path)}/{pattern}")
        )
        prefix_length = len(self.path) + 1
        return sorted(
            match.getPath().toString()[prefix_length:] for match in matches or ()
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a new file. Raise if it already exists."""
        stream = self._fs.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text_atomically(self, name: str, text: str) -> None:
        """Write a new file via a temporary file and rename, so readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.create_text(temp_name, text)
        if not self._fs.rename(self._locate(temp_name), self._locate(name)):
            raise OSError(f"could not finish {self.path}/{name}")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


class ScratchDir(Folder):
    """A new, uniquely named folder under ``spark.checkpoint.dir``, which all executors share.

    A local session that names no such folder uses its warehouse. The new folder is removed at
    the end of a ``with`` block, or else when the application ends.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{_get_shared_folder(spark)}/casewright-{uuid.uuid4().hex}"
        )
        self._spark = spark
        self._made = self._to_path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)

    def hold(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Materialize ``df`` as a Parquet table, optionally partitioned, and read it back.

        Unlike a cache, the table survives executor loss, truncates lineage and has a known size.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_cols).parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def hold_in_parts(self, df: DataFrame, batch_size: int) -> Iterator[DataFrame]:
        """Materialize ``df`` once and yield all its rows in batches of at most ``batch_size``.

        Each batch is a set of files. Where the data allows, it has one file per core, all with the
        same row count and a similar size.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows_per_file = max(
            1, batch_size // self._spark.sparkContext.defaultParallelism
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            path, compression="zstd"
        )
        stored_df = self._spark.read.schema(df.schema).parquet(escape_glob(path))
        file_stats = stored_df.groupBy(
            "_metadata.file_size", "_metadata.file_name"
        ).count()
        file_stats = file_stats.select("count", "file_size", "file_name").collect()
        batches, remaining_capacity = [], 0
        for n_rows, _, name in sorted(file_stats, reverse=True):
            if n_rows > remaining_capacity:
                batches.append([])
                remaining_capacity = batch_size
            batches[-1].append(escape_glob(f"{path}/{name}"))
            remaining_capacity -= n_rows
        for paths in batches:
            yield (
                self._spark.read.schema(df.schema).parquet(*paths)
                if len(batches) > 1
                else stored_df
            )

    def hold_instead_of_shuffles(self, df: DataFrame) -> DataFrame:
        """Materialize the small result of large shuffles and delete the shuffle files immediately."""
        with unless_set(self._spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
            return self.hold(df)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table that is kept until the application exits."""
    return ScratchDir(df.sparkSession).hold(df)
