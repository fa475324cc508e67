"""Readers for the source file formats of prompt collections.

``paths`` is a file, a directory, a glob pattern, or a list of those; directories are read
recursively. Executors validate every file before a reader returns, and a file that is malformed
or missing a column raises a :class:`DataError` that names it. Records are never skipped, and a
large file is split across tasks according to its size.

Each ``read_`` function returns only the requested columns. Its ``scan_`` counterpart adds the
source ``_file`` of each row, and supports filtering by file name and per-file required columns.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    get,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from casewright.frames import union_by_name
from casewright.schema import TABLE_SCHEMAS, to_ddl, quoted, require_columns
from casewright.sources import csv_files
from casewright.sources.copies import COMPRESSED_SUFFIX_PATTERN
from casewright.sources.folders import escape_glob
from casewright.sources.json_files import COLUMNS, RECORDS, CorpusDialect, RecordDialect
from casewright.sources.splits import FileSplits

Paths = str | Sequence[str]
# Maps a file path to its required columns. Other columns are read as null if they are missing.
RequiredColumnsFn = Callable[[str], Iterable[str]]


def _listed(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _percent_decode(text: str | Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def select_and_cast(
    df: DataFrame, columns: Mapping[str, str], source: str
) -> DataFrame:
    """Select ``columns`` and cast them to the given types. Raise if any is missing."""
    actual_types = dict(df.dtypes)
    require_columns(actual_types, columns, source)
    return df.selectExpr(
        *(
            (
                quoted(name)
                if actual_types[name] == dtype
                else f"CAST({quoted(name)} AS {dtype})"
            )
            for name, dtype in columns.items()
        )
    )


def _check_footers(
    df: DataFrame, columns: Iterable[str], get_required: RequiredColumnsFn
) -> None:
    """Validate required columns, reading footers only for files where one is entirely null."""
    counts = (count(quoted(name)).alias(name) for name in columns)
    counts_df = df.groupBy(col("_metadata.file_path").alias("_file")).agg(*counts)
    candidates_df = counts_df.where(
        " OR ".join(f"{quoted(name)} = 0" for name in columns)
    )
    for row in candidates_df.toLocalIterator():
        file = unquote(row._file)
        if null_columns := [name for name in get_required(file) if not row[name]]:
            require_columns(
                df.sparkSession.read.parquet(escape_glob(file)).columns,
                null_columns,
                file,
            )


def require_columns_in_every_file(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise if any Parquet input file of ``df`` is missing a column, which would read as null."""
    if len(df.inputFiles()) > 1:
        _check_footers(df, columns, lambda file: columns)


def extract_partition_value(name: str) -> Column:
    """Return the value of the innermost ``name=value`` partition directory in ``_file``, or null."""
    raw_value = get(regexp_extract_all("_file", lit(f"(?s)^.*/{name}=([^/]*)/")), 0)
    return when(raw_value != "__HIVE_DEFAULT_PARTITION__", _percent_decode(raw_value))


def scan_parquet(
    spark: SparkSession,
    paths: Paths,
    columns: Mapping[str, str],
    get_required: RequiredColumnsFn,
    glob: str = "*",
) -> DataFrame:
    """Like :func:`read_parquet` without casts, for files whose names match ``glob``."""
    reader = spark.read.schema(to_ddl(columns))
    df = reader.parquet(*_listed(paths), recursiveFileLookup=True, pathGlobFilter=glob)
    _check_footers(df, columns, get_required)
    return df.withColumn("_file", _percent_decode("_metadata.file_path"))


def read_parquet(
    spark: SparkSession, paths: Paths, columns: Mapping[str, str]
) -> DataFrame:
    """Read ``columns`` from Parquet files and cast them to the given types."""
    df = spark.read.parquet(*_listed(paths), recursiveFileLookup=True, mergeSchema=True)
    typed_df = select_and_cast(df, columns, str(paths))
    require_columns_in_every_file(df, list(columns))
    return typed_df


def scan_csv(
    spark: SparkSession,
    paths: Paths,
    columns: Sequence[str],
    get_required: RequiredColumnsFn,
    aliases: Mapping[str, str] | None = None,
    name_regex: str = "",
) -> DataFrame:
    """Like :func:`read_csv`, for files whose names contain a match for ``name_regex``."""
    dialect = csv_files.CsvDialect(get_required, aliases or {})
    splits = FileSplits(spark, _listed(paths), dialect, named=name_regex)
    names = columns or (name for header in splits.forms for name in json.loads(header))
    schema = dict.fromkeys(names, "string")
    return splits.read(partial(csv_files.cells, wanted=list(schema)), schema)


def read_csv(
    spark: SparkSession,
    paths: Paths,
    columns: Sequence[str] = (),
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``columns`` (all by default) from UTF-8 CSV files, matching them by header name.

    Fields are strings, may span lines and are null only if empty. Quotes inside an unquoted field
    are literal, and blank lines are ignored. Files may differ in column order, extra columns, line
    endings and byte-order mark. A file is malformed if a quoted field is unterminated or continues
    after its closing quote, or if a record's field count differs from the header's. An unnamed
    column, such as a saved row index, is named ``_c`` followed by its zero-based position.

    Args:
        aliases: Mapping from header name to column name, where the two differ.
    """
    return scan_csv(spark, paths, columns, lambda file: columns, aliases).drop("_file")


def _pivot_cells_to_rows(cells_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Reassemble the rows of column-oriented files by grouping cells on file and row label."""

    def get_single_value(name: str) -> Column:
        message = format_string(
            "%s has the row label %s twice in a column", "_file", "_label"
        )
        is_duplicate = count(quoted(name)) > 1
        return (
            when(is_duplicate, raise_error(message))
            .otherwise(F.max(quoted(name)))
            .alias(name)
        )

    return (
        cells_df.groupBy("_file", "_label")
        .agg(*map(get_single_value, columns))
        .drop("_label")
    )


def scan_records(
    spark: SparkSession,
    paths: Paths,
    columns: Mapping[str, str],
    get_required: RequiredColumnsFn,
    name_regex: str = "",
) -> DataFrame:
    """Like :func:`read_records`, for file names matching ``name_regex``. Adds the layout as ``_form``."""
    dialect = RecordDialect(
        to_arrow_schema(DataType.fromDDL(to_ddl(columns))), get_required
    )
    splits = FileSplits(spark, _listed(paths), dialect, dialect.inspect, name_regex)

    def read_layout(layout: str) -> DataFrame:
        df = splits.read(
            dialect.arrays, {**columns, "_label": "string"}, f"form = '{layout}'"
        )
        df = _pivot_cells_to_rows(df, columns) if layout == COLUMNS else df
        return df.select(*map(quoted, columns), "_file", lit(layout).alias("_form"))

    return union_by_name([read_layout(layout) for layout in splits.forms or [RECORDS]])


def read_records(
    spark: SparkSession, paths: Paths, columns: Mapping[str, str]
) -> DataFrame:
    """Read tabular data from JSON files, each of which may use any of these layouts.

    - An array of records, or a single record.
    - One record per line, if the extension is ``.jsonl`` or ``.ndjson``.
    - One object per column, mapping row label to value: ``{"prompt": {"0": "a", "1": null}}``.
      Only this layout requires a shuffle, to align the values by row label.

    A record may omit a field, but the column counts as missing if every record in a file omits it.
    String columns accept any JSON value; values in other columns must match the column type.
    """
    return scan_records(spark, paths, columns, lambda file: columns).drop(
        "_file", "_form"
    )


def scan_corpus(spark: SparkSession, paths: Paths, name_regex: str = "") -> DataFrame:
    """Like :func:`read_corpus`, for files whose names contain a match for ``name_regex``."""
    columns = TABLE_SCHEMAS["raw_corpus"]
    dialect = CorpusDialect(
        to_arrow_schema(DataType.fromDDL(to_ddl(columns))), lambda file: columns
    )
    splits = FileSplits(spark, _listed(paths), dialect, dialect.inspect, name_regex)
    return splits.read(dialect.arrays, columns)


def read_corpus(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read a nested corpus as ``lang`` and ``topics``, a map from topic to a list of prompts.

    A file contains records with these two keys, or objects that map language to topics: a single
    one, an array of them, or one per line. A large object keyed by language is split between
    prompts, so the same language and topic may appear in multiple rows.
    """
    return scan_corpus(spark, paths).drop("_file")


def scan_dialogues(
    spark: SparkSession, paths: Paths, name_regex: str = ""
) -> DataFrame:
    """Like :func:`read_dialogues`, for files whose names contain a match for ``name_regex``."""
    lines_df = spark.read.text(_listed(paths), recursiveFileLookup=True)
    name = col("_metadata.file_name")
    path = col("_metadata.file_path")
    return lines_df.where(name.rlike(name_regex)).select(
        regexp_replace(
            _percent_decode(name), f"{COMPRESSED_SUFFIX_PATTERN}$", ""
        ).alias("file_name"),
        col("value").alias("line"),
        _percent_decode(path).alias("_file"),
    )


def read_dialogues(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read JSON Lines files of conversations as ``file_name`` and the unparsed ``line``.

    The file name identifies the topic, so any compression suffix is stripped from it.
    """
    return scan_dialogues(spark, paths).drop("_file")
