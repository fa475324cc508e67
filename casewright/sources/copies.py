"""Stage landed files so that any task can read any byte range.

Most files are read in place. Compressed files are first decompressed into the shared scratch
directory. Files on a filesystem that only Spark can access are copied there with Spark's text
reader, one part per input split, so the copy runs in parallel and no task loads a whole file.
"""

import io
import json
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from shutil import copyfileobj
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casewright.sources.folders import Folder, resolve_arrow_path

_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd", "zstd": "zstd", "lz4": "lz4"}
COMPRESSED_SUFFIX_PATTERN = rf"\.({'|'.join(_CODECS)})"
_SPARK_CODEC_PATTERN = r"\.(gz|bz2)$"
# Marks a location as a manifest that lists the location and size of each part.
_MULTIPART_PREFIX = "parts+"
_LOCATION_SCHEMA = "file string, location string, size long"


class _MultipartReader(io.RawIOBase):
    """A seekable reader that exposes the parts of a staged copy as a single file."""

    def __init__(self, parts: Sequence[tuple[str, int]]):
        self._locations = [location for location, _ in parts]
        self._starts = list(accumulate((size for _, size in parts), initial=0))
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._place,
            io.SEEK_END: self._starts[-1],
        }
        self._place = origins[whence] + offset
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        part_index = bisect_right(self._starts, self._place) - 1
        if part_index == len(self._locations):
            return 0
        with open_location(self._locations[part_index]) as part:
            data = part.read_at(len(buffer), self._place - self._starts[part_index])
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)


def open_location(location: str) -> pa.NativeFile:
    """Open the file at a ``location`` returned by :func:`resolve_file_locations`."""
    if location.startswith(_MULTIPART_PREFIX):
        with open_location(location.removeprefix(_MULTIPART_PREFIX)) as manifest:
            return pa.PythonFile(
                io.BufferedReader(_MultipartReader(json.load(manifest))), "r"
            )
    filesystem, path = resolve_arrow_path(location)
    return filesystem.open_input_file(path)


def _create_unique_file(staging_dir: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file so task attempts never collide. Only one attempt is used."""
    location = f"{staging_dir}/{uuid.uuid4().hex}"
    filesystem, path = resolve_arrow_path(location)
    return location, filesystem.open_output_stream(path)


def _is_arrow_accessible(spark: SparkSession, path: str) -> bool:
    try:
        filesystem, location = resolve_arrow_path(Folder(spark, path).path)
        filesystem.get_file_info(location)
    except (OSError, pa.ArrowException):
        return False
    return True


def _decompress_files(files: DataFrame, staging_dir: str) -> DataFrame:
    """Decompress each file from its ``content`` column if present, otherwise from its ``path``."""

    def decompress_file(file: dict) -> dict:
        raw = (
            pa.BufferReader(file["content"])
            if "content" in file
            else open_location(file["path"])
        )
        codec = _CODECS[file["path"].rpartition(".")[2].lower()]
        location, target = _create_unique_file(staging_dir)
        with pa.input_stream(raw, codec) as source, target:
            copyfileobj(source, target)
            return {"file": file["path"], "location": location, "size": target.tell()}

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            try:
                yield pa.RecordBatch.from_pylist([decompress_file(file)])
            except OSError as error:
                raise OSError(f"{file['path']} could not be copied: {error}") from error

    return files.mapInArrow(decompress_batches, _LOCATION_SCHEMA)


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, list[bytes]]]:
    """Slice batches of (file, split start, text) rows at input split boundaries."""
    for files, starts, texts in (batch.columns for batch in batches if len(batch)):
        is_boundary = pc.or_(
            *(pc.not_equal(column[1:], column[:-1]) for column in (files, starts))
        )
        for first, end in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(texts)]
        ):
            yield unquote(files[first].as_py()), starts[first].as_py(), texts[
                first:end
            ].to_pylist()


def _copy_in_parts(text_df: DataFrame, delimiter: bytes, staging_dir: str) -> DataFrame:
    """Rebuild files from delimited records, one part per split. A trailing delimiter is dropped."""

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), chunks in groupby(
            _group_by_split(batches), lambda chunk: chunk[:2]
        ):
            location, target = _create_unique_file(staging_dir)
            with target:
                for index, (*_, records) in enumerate(chunks):
                    target.write(
                        delimiter.join([b"", *records] if start or index else records)
                    )
                part = {
                    "file": file,
                    "location": location,
                    "size": target.tell(),
                    "start": start,
                }
            yield pa.RecordBatch.from_pylist([part])

    def write_manifest(file_parts: pa.Table) -> pa.Table:
        if len(file_parts) == 1:
            return file_parts.drop_columns("start")
        parts = file_parts.sort_by("start").to_pydict()
        location, target = _create_unique_file(staging_dir)
        with target:
            target.write(
                json.dumps(list(zip(parts["location"], parts["size"]))).encode()
            )
        file, size = parts["file"][0], sum(parts["size"])
        return pa.table(
            {"file": [file], "location": [_MULTIPART_PREFIX + location], "size": [size]}
        )

    text_df = text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
    )
    parts = text_df.mapInArrow(write_parts, f"{_LOCATION_SCHEMA}, start long")
    return parts.groupBy("file").applyInArrow(write_manifest, _LOCATION_SCHEMA)


def resolve_file_locations(
    listing: DataFrame,
    paths: Sequence[str],
    name_pattern: str,
    delimiter: str,
    staging_dir: str,
) -> DataFrame:
    """Return each matching ``file`` with the ``location`` and ``size`` of its uncompressed data.

    On a filesystem that only Spark can access, a file that Spark cannot decompress is loaded
    whole into a single task.

    Args:
        listing: All files at ``paths``, as listed by Spark's ``binaryFile`` source.
        name_pattern: A regular expression that selects files by name.
        delimiter: A character that occurs throughout the files and is safe to drop at their end.
        staging_dir: The directory for staged copies.
    """
    spark = listing.sparkSession
    file_name = col("_metadata.file_name")
    is_selected = file_name.rlike(name_pattern)
    is_compressed = file_name.rlike(f"(?i){COMPRESSED_SUFFIX_PATTERN}$")
    if all(_is_arrow_accessible(spark, path) for path in paths):
        compressed = listing.filter(is_selected & is_compressed).select("path")
        uncompressed = listing.filter(is_selected & ~is_compressed).selectExpr(
            "path AS file", "path", "length"
        )
    else:
        is_compressed &= ~file_name.rlike(_SPARK_CODEC_PATTERN)
        compressed = listing.filter(is_selected & is_compressed).select(
            "path", "content"
        )
        text_df = spark.read.text(
            list(paths), lineSep=delimiter, recursiveFileLookup=True
        )
        uncompressed = _copy_in_parts(
            text_df.filter(is_selected & ~is_compressed),
            delimiter.encode(),
            staging_dir,
        )
    return _decompress_files(compressed, staging_dir).union(uncompressed)
