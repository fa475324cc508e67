"""Write WARC 1.1 archives and scan archives record by record, tolerating corruption.

Tasks stream byte ranges through Arrow file systems, so there is no limit on file size.
A folder is a local path or a ``file``, ``hdfs``, ``s3`` or ``gs`` URI accessible to all executors.
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from casewright.llm.columns import text_or_empty
from casewright.sources.folders import Folder, resolve_arrow_path, materialize

_GZIP_START = b"\x1f\x8b\x08"
_PLAIN_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 22
_SEGMENTS_PER_BATCH = 10_000
_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
    }
)
_SEGMENT_SCHEMA = _INDEX_SCHEMA.append(pa.field("readable", pa.bool_())).append(
    pa.field("digest", pa.binary())
)
_SCAN_SCHEMA = _SEGMENT_SCHEMA.insert(0, pa.field("split", pa.int64()))


class Segment(NamedTuple):
    """A record or a corrupt byte range of a file, with the SHA-256 of its stored bytes."""

    offset: int
    length: int
    url: str | None
    readable: bool
    digest: bytes


def serialize_record(record_id: str, url: str, date: str, payload: bytes) -> bytes:
    """Serialize a resource record as a standalone gzip member. The output is deterministic."""
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_id).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + payload + _BLANK_LINE, 1, _GZIP_WBITS
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    file_bytes: int = 1 << 30,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to ``.warc.gz`` files of about ``file_bytes`` in a new folder.

    Returns an index with the ``file``, ``offset``, ``length`` and ``url`` of each record. Null URLs
    and pages are written as empty, and duplicate rows become separate records. Each file is written
    to a temporary path and renamed once complete; a retried task reuses the same final name.
    ``date`` is the crawl timestamp, such as 2025-03-01T00:00:00Z.
    """
    target = Folder(pages.sparkSession, folder)
    if target.glob("*"):
        raise FileExistsError(f"{target.path} is not empty")
    output_path = target.path
    fs, root = resolve_arrow_path(output_path)
    fs.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), task = resolve_arrow_path(output_path), TaskContext.get()
        rows = (row for batch in batches for row in zip(batch["url"], batch["payload"]))
        for file_number, first_row in enumerate(rows):
            name = f"part-{task.partitionId():05}-{file_number:04}.warc.gz"
            index = []
            offset = 0
            temp_path = f"{root}/.{name}.{task.taskAttemptId()}"
            with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
                for url, payload in chain([first_row], rows):
                    url, payload = url.as_py(), payload.as_py()
                    record = serialize_record(
                        f"{date}/{name}/{offset}/{url}", url, date, payload
                    )
                    index.append((name, offset, len(record), url))
                    offset += stream.write(record)
                    if offset >= file_bytes:
                        break
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch(list(zip(*index)), _INDEX_SCHEMA)

    payload = coalesce(col(html_column).cast("binary"), lit(b"")).alias("payload")
    rows = pages.select(text_or_empty(url_column).alias("url"), payload)
    return materialize(
        rows.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    )


def _read_blocks(stream: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    stream.seek(start)
    for offset in range(start, end, _READ_BYTES):
        yield stream.read(min(_READ_BYTES, end - offset))


def _get_header_field(header: bytes, name: bytes) -> bytes | None:
    match = re.search(rb"(?i)\n" + name + rb":[ \t]*([^\r\n]*)", header)
    return match and match[1].rstrip()


def _extend_header(head: bytearray, more: bytes) -> bytes | None:
    """Append ``more`` to the ``head`` buffer and return the header, of any length, once complete.

    Returns None while the header is incomplete, and empty bytes if the data is not a WARC record.
    """
    head += more
    end = head.find(_BLANK_LINE, max(len(head) - len(more) - len(_BLANK_LINE), 0))
    is_invalid = not _PLAIN_START.startswith(head[: len(_PLAIN_START)])
    return b"" if is_invalid else bytes(head[:end]) if end >= 0 else None


def _read_gzip_record(
    stream: BinaryIO, start: int, size: int
) -> tuple[int, bytes] | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    head = bytearray()
    header = None
    for block in _read_blocks(stream, start, size):
        try:
            decompressed = decompressor.decompress(block)
        except zlib.error:
            break
        header = _extend_header(head, decompressed) if header is None else header
        if decompressor.eof:
            return (
                (stream.tell() - len(decompressor.unused_data), header)
                if header
                else None
            )
    return None


def _read_plain_record(
    stream: BinaryIO, start: int, size: int
) -> tuple[int, bytes] | None:
    parse_attempts = map(
        partial(_extend_header, bytearray()), _read_blocks(stream, start, size)
    )
    header = next((header for header in parse_attempts if header is not None), b"")
    length = _get_header_field(header, b"Content-Length") or b""
    if not (length.isdigit() and len(length) < 19):
        return None
    end = start + len(header) + int(length) + 2 * len(_BLANK_LINE)
    trailer = _read_blocks(stream, end - len(_BLANK_LINE), end)
    return (end, header) if end <= size and b"".join(trailer) == _BLANK_LINE else None


def _find_marker(stream: BinaryIO, marker: bytes, start: int, size: int) -> int:
    tail = b""
    for block in _read_blocks(stream, start, size):
        window = tail + block
        if (position := window.find(marker)) >= 0:
            return stream.tell() - len(window) + position
        tail = window[1 - len(marker) :]
    return size


def iter_segments(
    stream: BinaryIO, size: int, compressed: bool, split: range | None = None
) -> Iterator[Segment]:
    """Yield segments covering every byte of a file, resyncing at the next record after corruption.

    If ``split`` is given, yield only the records that start in that offset range, along with any
    corrupt bytes that follow each of them.
    """
    read_record, marker = (
        (_read_gzip_record, _GZIP_START)
        if compressed
        else (_read_plain_record, _PLAIN_START)
    )

    def find_next_record(start: int, stop: int) -> int:
        """Return the offset of the first record starting in ``start:stop``, else the file size."""
        limit = min(size, stop + len(marker) - 1)
        while (start := _find_marker(stream, marker, start, limit)) < limit:
            if read_record(stream, start, size):
                return start
            start += 1
        return size

    split = range(size) if split is None else split
    start = find_next_record(split.start, split.stop) if split.start else 0
    while start < size:
        record = read_record(stream, start, size)
        if record and start >= split.stop:
            return
        end, header = record or (find_next_record(start + 1, size), b"")
        digest = hashlib.sha256()
        url = _get_header_field(header, b"WARC-Target-URI")
        for block in _read_blocks(stream, start, end):
            digest.update(block)
        url = None if url is None else url.decode(errors="replace")
        yield Segment(start, end - start, url, record is not None, digest.digest())
        start = end


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path``, name (``file``) and ``size`` of every non-empty WARC file under a folder.

    Extensions are case-insensitive, and files that Spark treats as hidden are included. A missing
    folder raises an error, so that a mistyped path is not mistaken for a healthy replica.
    """
    root = Folder(spark, folder)
    if not root.has_folder(""):
        raise FileNotFoundError(f"{root.path} is not a folder")
    fs, base_path = resolve_arrow_path(root.path)
    sizes = {
        info.path.removeprefix(base_path).lstrip("/"): info.size
        for info in fs.get_file_info(FileSelector(base_path, recursive=True))
        if info.size and info.base_name.lower().endswith((".warc", ".warc.gz"))
    }
    listing = pa.table({"file": list(sizes), "size": list(sizes.values())})
    archives = spark.createDataFrame(listing, "file string, size long")
    return archives.select(concat(lit(f"{root.path}/"), "file").alias("path"), "*")


def _drop_embedded_segments(segments: DataFrame) -> DataFrame:
    """Drop segments that lie inside a record from an earlier split, as in a nested archive."""
    end = col("offset") + col("length")
    extents = segments.groupBy("file", "split").agg(
        F.min("offset").alias("first"), F.max(end).alias("end")
    )
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = extents.withColumn("covered", F.max("end").over(preceding_splits)).where(
        "first < covered"
    )
    joined = segments.join(materialize(overlaps), ["file", "split"], "left")
    return joined.where(end > coalesce("covered", lit(0))).select(
        *_SEGMENT_SCHEMA.names
    )


def scan_archives(
    spark: SparkSession, folder: str, split_bytes: int = 256 << 20
) -> DataFrame:
    """Return every ``Segment`` of the files found by ``list_archives``, with its ``file``.

    Each task reads about ``split_bytes``, so a single large file is scanned in parallel.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_info in (row for batch in batches for row in batch.to_pylist()):
            fs, path = resolve_arrow_path(split_info["path"])
            split = range(split_info["split"], split_info["split"] + split_bytes)
            with fs.open_input_file(path) as source:
                stream = io.BufferedReader(source, _BUFFER_BYTES)
                segments = iter_segments(
                    stream, split_info["size"], path.lower().endswith(".gz"), split
                )
                rows = (
                    (split.start, split_info["file"], *segment) for segment in segments
                )
                while chunk := list(islice(rows, _SEGMENTS_PER_BATCH)):
                    yield pa.record_batch(list(zip(*chunk)), _SCAN_SCHEMA)

    archives = list_archives(spark, folder)
    total_bytes = archives.agg(F.sum("size")).first()[0] or 0
    n_tasks = max(spark.sparkContext.defaultParallelism, total_bytes // split_bytes)
    splits = archives.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS split"
    )
    scanned = splits.repartition(n_tasks).mapInArrow(
        scan_partition, from_arrow_schema(_SCAN_SCHEMA)
    )
    return _drop_embedded_segments(materialize(scanned))
