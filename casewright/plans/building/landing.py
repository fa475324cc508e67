"""Ingest source files from a landing directory into the raw tables.

The directory has one subdirectory per table. If a table has multiple collections, each one's
files can be at any depth under a ``source_name=<collection>`` partition directory::

    raw_behaviors/behaviors.csv
    raw_tactics/source_name=tactics/2025/march.json.gz
    raw_prompts/source_name=summary_train/part-0.parquet
    raw_corpus/by_language.json
    raw_dialogues/Travel plans.jsonl

Following Spark convention, names starting with ``_`` or ``.`` are ignored as marker or temp files.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    is_valid_utf8,
    lit,
    raise_error,
    regexp_extract,
    when,
)

from casewright.frames import create_empty_df, union_by_name
from casewright.functions.expressions import map_values
from casewright.operators.grouping import aggregate_by
from casewright.operators.reshape import flatten_corpus
from casewright.plans.building.outputs import build_all_outputs
from casewright.plans.building.recipes import RECIPES
from casewright.schema import TABLE_SCHEMAS, DataError
from casewright.session import run_concurrently
from casewright.sources import files as readers
from casewright.sources.copies import COMPRESSED_SUFFIX_PATTERN
from casewright.sources.folders import Folder, ScratchDir, escape_glob, materialize
from casewright.sources.releases import Release, ReleaseManager

RAW_TABLES: Mapping[str, Mapping[str, str]] = {
    "raw_tactics": TABLE_SCHEMAS["raw_tactics"],
    "raw_behaviors": TABLE_SCHEMAS["raw_behaviors"],
    "raw_prompts": TABLE_SCHEMAS["raw_prompts"],
    "raw_renderings": TABLE_SCHEMAS["raw_renderings"],
    "raw_violations": {
        "question_id": "bigint",
        **TABLE_SCHEMAS["raw_violations"],
        "violation_subtype": "string",
    },
    "raw_injections": TABLE_SCHEMAS["raw_injections"],
    "raw_corpus": TABLE_SCHEMAS["raw_corpus"],
    "raw_dialogues": TABLE_SCHEMAS["raw_dialogues"],
}

_FORMAT_BY_EXTENSION = {
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
    "ndjson": "json",
    "parquet": "parquet",
}
# CSV header aliases for the columns that no recipe reads.
_HEADER_ALIASES = {"ID": "question_id", "违规子类": "violation_subtype"}


def _get_required_columns(
    table: str, columns: Sequence[str]
) -> readers.RequiredColumnsFn:
    """Return a function that maps a file path to its required columns.

    These are the columns read by its collection's recipes, or all ``columns`` if it has no recipe.
    """
    columns_by_collection = defaultdict(set)
    for source in (recipe.source for recipe in RECIPES if recipe.source.table == table):
        for collection in source.collections or [None]:
            columns_by_collection[collection].update(source.columns or columns)

    def get_columns_for_file(path: str) -> list[str]:
        source_names = [
            None,
            *map(unquote, re.findall("/source_name=([^/]*)(?=/)", path)),
        ]
        return [
            name
            for name in columns
            if name in columns_by_collection.get(source_names[-1], columns)
        ]

    return get_columns_for_file


def _cast_from_string(name: str, dtype: str) -> Column:
    value = col(name).try_cast(dtype)
    error_message = format_string(
        f"%s has a value in {name} that is no {dtype}: %s", "_file", name
    )
    return when(
        value.isNull() & col(name).isNotNull(), raise_error(error_message)
    ).otherwise(value)


def _file_name_pattern(file_format: str) -> str:
    """Return a regex that matches file names of the given format, compressed or not."""
    extensions = "|".join(
        ext for ext, fmt in _FORMAT_BY_EXTENSION.items() if fmt == file_format
    )
    return rf"\.({extensions})({COMPRESSED_SUFFIX_PATTERN})?$"


def _scan_topic_files(spark: SparkSession, path: str) -> DataFrame:
    """Read dialogue files as unparsed lines, since the downstream job quarantines invalid ones."""
    encoding_error = raise_error(format_string("%s is not UTF-8 text", "_file"))
    line = when(is_valid_utf8("line"), col("line")).otherwise(encoding_error)
    df = readers.scan_dialogues(spark, path, _file_name_pattern("json"))
    return df.withColumns({"line": line, "_form": lit("lines")})


def _scan(
    spark: SparkSession, folder: Folder, table: str, file_format: str
) -> DataFrame:
    """Read a table's files of one format, adding the ``_file`` and ``_form`` metadata columns."""
    path = escape_glob(f"{folder.path}/{table}")
    name_pattern = _file_name_pattern(file_format)
    columns = {
        name: dtype
        for name, dtype in RAW_TABLES[table].items()
        if name != "source_name"
    }
    scalar_columns = {
        name: dtype for name, dtype in columns.items() if not dtype.startswith("array")
    }
    match file_format, table:
        case "json", "raw_corpus":
            return readers.scan_corpus(spark, path, name_pattern).withColumn(
                "_form", lit("nested")
            )
        case "json", "raw_dialogues":
            return _scan_topic_files(spark, path)
        case "json", _:
            return readers.scan_records(
                spark,
                path,
                columns,
                _get_required_columns(table, list(scalar_columns)),
                name_pattern,
            )
    if file_format == "parquet":
        df = readers.scan_parquet(
            spark,
            path,
            columns,
            _get_required_columns(table, list(columns)),
            "*.parquet",
        )
    else:
        aliases = _HEADER_ALIASES | {
            k: v for r in RECIPES for k, v in r.source.aliases.items()
        }
        df = readers.scan_csv(
            spark,
            path,
            list(scalar_columns),
            _get_required_columns(table, list(scalar_columns)),
            aliases,
            name_pattern,
        )
        df = df.withColumns(
            {
                name: _cast_from_string(name, dtype)
                for name, dtype in scalar_columns.items()
                if dtype != "string"
            }
        )
    return df.withColumn("_form", lit(file_format))


def _list_landed_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """List each landed ``_file`` with its ``table_name`` and the ``format`` of its extension."""
    tables = list(filter(folder.has_folder, RAW_TABLES))
    if unexpected_names := [
        name for name in folder.glob("raw_*") if name not in tables
    ]:
        raise DataError(
            f"{folder.path}/{unexpected_names[0]} is none of the folders {', '.join(RAW_TABLES)}"
        )
    if not tables:
        raise DataError(
            f"{folder.path} has none of the folders {', '.join(RAW_TABLES)}"
        )
    extension = regexp_extract(
        "path", rf"\.(parquet$|(?!parquet)\w+?)({COMPRESSED_SUFFIX_PATTERN})?$", 1
    )
    listings = [
        spark.read.format("binaryFile")
        .load(escape_glob(f"{folder.path}/{table}"), recursiveFileLookup=True)
        .select(lit(table), "path", map_values(extension, _FORMAT_BY_EXTENSION))
        .toDF("table_name", "_file", "format")
        for table in tables
    ]
    return union_by_name(listings)


def _group_formats_by_table(files: DataFrame) -> dict[str, list[str]]:
    formats = defaultdict(list)
    sample_files = aggregate_by(files, ["table_name", "format"], file="min(_file)")
    for table, file_format, file in sample_files.collect():
        if file_format is None:
            raise DataError(
                f"{file} has none of the endings {', '.join(_FORMAT_BY_EXTENSION)}"
            )
        if (table, file_format) == ("raw_corpus", "csv"):
            raise DataError(f"{file} is CSV, which cannot hold nested topics")
        formats[table].append(file_format)
    return formats


def _load_table(
    spark: SparkSession, folder: Folder, table: str, formats: Sequence[str]
) -> DataFrame:
    """Validate and parse all of a table's files and materialize the result as a scratch table."""
    columns = {**RAW_TABLES[table], "_file": "string", "_form": "string"}
    scans = run_concurrently(
        spark, *(partial(_scan, spark, folder, table, fmt) for fmt in formats)
    )
    collection = (
        readers.extract_partition_value("source_name")
        if "source_name" in columns
        else lit(None)
    )
    lineage_columns = {
        "table_name": lit(table),
        "source_name": collection.cast("string"),
    }
    df = union_by_name([create_empty_df(spark, columns), *scans]).withColumns(
        lineage_columns
    )
    return materialize(df) if scans else df


def _extract_records(table: str, df: DataFrame) -> DataFrame:
    """Return a table's records with their ``cells``, flattening the corpus to one per prompt."""
    value_columns = [
        name for name in RAW_TABLES[table] if name not in ("source_name", "categories")
    ]
    lineage_columns = ["table_name", "source_name", "_file", "_form"]
    if table == "raw_corpus":
        df, value_columns = flatten_corpus(df, lineage_columns), [
            "lang",
            "topic",
            "prompt",
        ]
    cells_expr = (
        f"array({', '.join(f'string({name})' for name in value_columns)}) AS cells"
    )
    return df.selectExpr(
        *lineage_columns, cells_expr, *{"categories"} & set(df.columns)
    )


def _publish_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Release, DataFrame]:
    """Load all landed files into a new release and return the release and the records read."""
    folder = Folder(spark, data_dir)
    files = _list_landed_files(spark, folder)
    formats = _group_formats_by_table(files)
    load_tasks = (
        partial(_load_table, spark, folder, table, formats[table])
        for table in RAW_TABLES
    )
    dfs_by_table = dict(zip(RAW_TABLES, run_concurrently(spark, *load_tasks)))
    records = union_by_name(
        [_extract_records(table, df) for table, df in dfs_by_table.items()]
    )
    record_counts = aggregate_by(
        union_by_name([files, records]),
        ["table_name", col("_file").alias("file")],
        file_form="coalesce(max(_form), max(format))",
        n_records="count(_form)",
    )
    with ReleaseManager(spark, out_dir).publish() as release:
        write_tasks = (
            partial(
                release.write_table, f"{table}.parquet", df.select(*RAW_TABLES[table])
            )
            for table, df in dfs_by_table.items()
        )
        run_concurrently(
            spark, partial(release.report, "records_read", record_counts), *write_tasks
        )
    return release, records


def load_landed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a directory of CSV, JSON and Parquet files of any size into the raw tables.

    ``data_dir`` has one directory per table, containing a ``source_name=<collection>`` partition
    for each of the table's collections. Columns are matched by name; those that no recipe reads are
    optional. A malformed file, missing required column, unknown extension or unrecognized ``raw_``
    directory fails the job before anything is written, and the error names the offending path.
    A table with no files is written empty. The release can be used as ``data_dir`` for the dataset
    jobs, and ``reports/records_read`` contains the record count of each file.

    Returns every record read, including duplicates, with its file format and its values as strings.
    The nested corpus yields one record per prompt, with its language and topic.
    """
    _, records = _publish_tables(spark, data_dir, out_dir)
    return records.drop("_file").withColumnRenamed("_form", "file_form")


def build_from_landed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Ingest the source files, build the outputs of all sixteen jobs and return their manifest.

    Files are loaded into a release under ``raw``, as in ``load_landed_files``, only once even if
    several jobs share them. The outputs are then built into a release under ``outputs``, as in
    ``build_all_outputs``. An invalid file or an aborted run leaves the previous outputs intact.
    """
    root = out_dir or ScratchDir(spark).path
    raw_release, _ = _publish_tables(spark, data_dir, f"{root}/raw")
    return build_all_outputs(
        spark, raw_release.path, f"{root}/outputs", order_by=order_by
    )
