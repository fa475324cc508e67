"""Readers for the tables at ``<data_dir>/<table>.parquet``, each a single file or a directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casewright.frames import EvaluationInputs
from casewright.operators.catalog import with_question_forms
from casewright.schema import TABLE_SCHEMAS, to_ddl
from casewright.session import run_concurrently
from casewright.sources.files import select_and_cast
from casewright.sources.folders import Folder, escape_glob


def table_path(data_dir: str, table: str) -> str:
    return escape_glob(f"{data_dir}/{table}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the given columns of a table, or all declared columns. Raises if any is missing."""
    table_schema = TABLE_SCHEMAS[table]
    required_columns = {name: table_schema[name] for name in columns or table_schema}
    path = table_path(data_dir, table)
    return select_and_cast(spark.read.parquet(path), required_columns, path)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables, listing their files and validating their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, table) for table in tables)
    )


def read_evaluation(
    spark: SparkSession, data_dir: str, question_forms: Sequence[str] = ()
) -> EvaluationInputs:
    """Read the four evaluation tables, adding extra word-question forms to use in grading."""
    table_names = (
        "published_cases",
        "dataset_catalog",
        "model_responses",
        "judge_verdicts",
    )
    cases_df, catalog_df, responses_df, verdicts_df = read_tables(
        spark, data_dir, *table_names
    )
    return EvaluationInputs(
        cases_df,
        with_question_forms(catalog_df, question_forms),
        responses_df,
        verdicts_df,
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
    # By default Spark ignores files over a week older than the newest, which would lose backfills.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, data_dir).has_folder(f"{table}.parquet"):
        return reader.parquet(table_path(data_dir, table))
    # A file stream needs a glob to read a single file or a directory that does not exist yet.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{table}.parquet}}")
