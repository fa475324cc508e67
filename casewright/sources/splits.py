"""Split raw text files on record boundaries so that many tasks can read one file in parallel.

Whether a newline or comma separates two records depends on all preceding text. Tasks therefore
first scan a file's blocks independently, summarizing each for every possible initial parser state.
Chaining these summaries, a few bytes each, gives the actual states and so the exact split offsets.
No text is shuffled, and a task holds only one block or record in memory at a time.
"""

import codecs
import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DataType

from casewright.operators.grouping import aggregate_by
from casewright.operators.sizing import estimate_source_bytes, get_max_split_bytes
from casewright.schema import DataError, to_ddl, require_columns
from casewright.sources.copies import resolve_file_locations, open_location
from casewright.sources.folders import ScratchDir

_MAX_BLOCK_BYTES = 8 << 20
_MIN_TASK_BYTES = 256 << 10
_PEEK_BYTES = 64 << 10

_CHUNK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("file", "location"), pa.string()),
        **dict.fromkeys(("size", "start", "end"), pa.int64()),
        **dict.fromkeys(("note", "form", "fault"), pa.string()),
        "missing": pa.list_(pa.string()),
    }
)


class FileChunk(NamedTuple):
    """The byte range ``start:end`` of a file of ``size`` bytes, which tasks read from ``location``.

    Attributes:
        note: JSON-serializable metadata: a block's scan summary or a split's parsing context.
        form: The record layout of a split.
        fault: An error message for a malformed file, phrased to follow the file name.
        missing: Required columns absent from the split's records; None if it has no records.
    """

    file: str
    location: str
    size: int
    start: int
    end: int
    note: Any = None
    form: str | None = None
    fault: str | None = None
    missing: list[str] | None = None

    def open(self) -> pa.NativeFile:
        return open_location(self.location)

    def read(self) -> bytes:
        with self.open() as stream:
            return stream.read_at(self.end - self.start, self.start)

    def peek(self) -> bytes:
        return self._replace(end=min(self.start + _PEEK_BYTES, self.size)).read()


class Dialect(Protocol):
    """Splitting rules for one file format. Raising ``ValueError`` marks a file as malformed.

    Attributes:
        delimiter: A character that occurs in every record and has no effect at the end of a file.
    """

    delimiter: str

    def separators(self, file: str) -> bytes:
        """Return the bytes after which a block may start."""

    def survey(self, block: FileChunk) -> Any:
        """Scan the block and summarize it for each possible initial parser state."""

    def cut(self, blocks: Sequence[FileChunk]) -> Iterable[FileChunk]:
        """Compute a file's splits, given all its blocks in order with their scan summaries."""


def _chunks_from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[FileChunk]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        yield FileChunk(**row | {"note": json.loads(row.get("note") or "null")})


def _chunks_to_batch(chunks: Iterable[FileChunk]) -> pa.RecordBatch:
    rows = [chunk._asdict() | {"note": json.dumps(chunk.note)} for chunk in chunks]
    return pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def _mark_malformed(chunk: FileChunk, error: ValueError) -> FileChunk:
    is_decode_error = isinstance(error, UnicodeDecodeError)
    return chunk._replace(
        note=None, fault="is not UTF-8 text" if is_decode_error else str(error)
    )


def _map_chunks(
    chunks_df: DataFrame, transform: Callable[[FileChunk], FileChunk]
) -> DataFrame:
    def try_transform(chunk: FileChunk) -> FileChunk:
        try:
            return chunk if chunk.fault else transform(chunk)
        except ValueError as error:
            return _mark_malformed(chunk, error)

    return chunks_df.mapInArrow(
        lambda batches: iter(
            [_chunks_to_batch(map(try_transform, _chunks_from_batches(batches)))]
        ),
        from_arrow_schema(_CHUNK_SCHEMA),
    )


def _align_block(block: FileChunk, separators: bytes) -> FileChunk:
    """Align both ends of a block to just after a separator, skipping any byte-order mark."""
    separator_pattern = re.compile(b"[%s]" % separators)
    with block.open() as stream:

        def find_next_boundary(start: int, end: int) -> int:
            for offset in range(start, end, _PEEK_BYTES):
                buffer = stream.read_at(min(_PEEK_BYTES, end - offset), offset)
                if match := separator_pattern.search(buffer):
                    return offset + match.end()
            return block.size

        if block.start:
            start = find_next_boundary(block.start, block.end)
        else:
            start = len(codecs.BOM_UTF8) * (
                stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
            )
        return block._replace(
            start=start, end=find_next_boundary(max(start, block.end), block.size)
        )


def _split_files(blocks_df: DataFrame, dialect: Dialect) -> DataFrame:
    def scan_block(block: FileChunk) -> FileChunk:
        block = _align_block(block, dialect.separators(block.file))
        return (
            block._replace(note=dialect.survey(block))
            if block.start < block.end
            else block
        )

    def compute_splits(file_blocks: pa.Table) -> pa.Table:
        blocks = [
            b
            for b in _chunks_from_batches(file_blocks.sort_by("start").to_batches())
            if b.start < b.end
        ]
        splits = [block for block in blocks if block.fault][:1]
        try:
            splits = list(dialect.cut(blocks)) if blocks and not splits else splits
        except ValueError as error:
            splits = [_mark_malformed(blocks[0], error)]
        return pa.Table.from_batches([_chunks_to_batch(splits)])

    return (
        _map_chunks(blocks_df, scan_block)
        .groupBy("file")
        .applyInArrow(compute_splits, from_arrow_schema(_CHUNK_SCHEMA))
    )


class FileSplits:
    """Validated splits of all files at the given paths. A malformed file raises :class:`DataError`.

    Compressed files, and files on storage that only Spark can open, are first copied to the shared
    scratch directory.

    Args:
        inspect_split: Validates a split and sets its ``form`` and ``missing`` fields, for formats
            where splitting cannot determine them.
        named: A regular expression that selects files by name.

    Attributes:
        forms: The distinct record layouts of the splits.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        dialect: Dialect,
        inspect_split: Callable[[FileChunk], FileChunk] | None = None,
        named: str = "",
    ):
        listing_df = spark.read.load(
            list(paths), "binaryFile", recursiveFileLookup=True
        )
        self._listing = listing_df.where(col("_metadata.file_name").rlike(named))
        total_bytes = estimate_source_bytes(listing_df)
        max_split_bytes = get_max_split_bytes(listing_df)
        usable_cores = min(
            spark.sparkContext.defaultParallelism, total_bytes // _MIN_TASK_BYTES
        )
        self._n_tasks = max(round(total_bytes / max_split_bytes), usable_cores, 1)
        block_bytes = min(
            total_bytes // self._n_tasks + 1, max_split_bytes, _MAX_BLOCK_BYTES
        )

        scratch = ScratchDir(spark)
        files_df = resolve_file_locations(
            listing_df, paths, named, dialect.delimiter, scratch.path
        )
        blocks_df = files_df.selectExpr(
            "*", f"explode(sequence(0, size, {block_bytes})) AS start"
        )
        blocks_df = blocks_df.withColumn(
            "end", expr(f"least(start + {block_bytes}, size)")
        )
        splits_df = _split_files(blocks_df.repartition(self._n_tasks), dialect)
        if inspect_split:
            splits_df = _map_chunks(splits_df.repartition(self._n_tasks), inspect_split)
        self._table = scratch.hold(splits_df)
        self.forms = self._checked_forms()

    def _checked_forms(self) -> list[str]:
        """A file lacks the columns that all of its splits with records lack."""
        intersection_expr = "aggregate(each, get(each, 0), (these, those) -> array_intersect(these, those))"
        files_df = aggregate_by(
            self._table,
            ["file"],
            form="min(form)",
            fault="nvl(min(fault), if(min(form) < max(form), 'mixes records and columns', NULL))",
            each="collect_set(missing)",
        ).withColumn("missing", expr(intersection_expr))
        is_invalid = "fault IS NOT NULL OR size(missing) > 0"
        first_invalid_expr = (
            f"min(struct(file, fault, missing)) FILTER (WHERE {is_invalid})"
        )
        form_rows = aggregate_by(
            files_df, ["form"], first="min(file)", bad=first_invalid_expr
        ).collect()
        for file, error_message, missing_cols in sorted(
            row.bad for row in form_rows if row.bad
        ):
            if error_message:
                raise DataError(f"{file} {error_message}")
            require_columns((), missing_cols, file)
        return [
            row.form for row in sorted(form_rows, key=lambda row: row.first) if row.form
        ]

    def read(
        self,
        parse: Callable[[FileChunk], Mapping[str, pa.Array]],
        columns: Mapping[str, str],
        split_filter: str = "true",
    ) -> DataFrame:
        """Parse the splits that match a SQL predicate, adding each row's source as ``_file``.

        ``parse`` must return at least one array. Any ``columns`` that it omits are null.
        """
        spark_schema = DataType.fromDDL(to_ddl({**columns, "_file": "string"}))
        arrow_schema = to_arrow_schema(spark_schema)

        def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for split in _chunks_from_batches(batches):
                parsed = parse(split)
                n_rows = len(next(iter(parsed.values())))
                parsed = {**parsed, "_file": pa.repeat(split.file, n_rows)}
                arrays = [
                    parsed.get(field.name, pa.nulls(n_rows, field.type))
                    for field in arrow_schema
                ]
                yield from pa.Table.from_arrays(
                    arrays, schema=arrow_schema
                ).to_batches()

        # The listing adds no rows but gives the optimizer a realistic size estimate. Otherwise the
        # result would appear as small as the splits table and could be broadcast.
        size_hint_df = self._listing.where("length < 0").selectExpr("path AS file")
        # Round-robin from one partition gives all tasks an equal share, as in Spark's own listing.
        splits_df = self._table.where(
            f"missing IS NOT NULL AND ({split_filter})"
        ).coalesce(1)
        balanced_df = splits_df.unionByName(
            size_hint_df, allowMissingColumns=True
        ).repartition(self._n_tasks)
        return balanced_df.mapInArrow(parse_splits, spark_schema)
