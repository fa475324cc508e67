"""Read prompt collections from their raw table or from landed files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casewright.frames import union_by_name
from casewright.schema import TABLE_SCHEMAS
from casewright.sources import files as readers
from casewright.sources.tables import read_table, stream_table, table_path

LandedFiles = Mapping[str, readers.Paths]


@dataclass(frozen=True)
class Source:
    """The input source for a dataset.

    Attributes:
        table: The name of the raw table.
        landed_as: The format of the original files.
        columns: The required columns, as named in the table; empty to read all columns.
        collections: The ``source_name`` values to read; empty if the table is a single collection,
            which is then named after the table.
        headers: A mapping from column name to its alternative header in CSV files.
    """

    table: str
    landed_as: Literal["csv", "records", "corpus", "parquet", "lines"]
    columns: tuple[str, ...] = ()
    collections: tuple[str, ...] = ()
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def names(self) -> tuple[str, ...]:
        """The collection names accepted as keys for landed files."""
        return self.collections or (self.table,)

    @property
    def aliases(self) -> dict[str, str]:
        return {header: column for column, header in self.headers.items()}

    def read(
        self, spark: SparkSession, data_dir: str, files: LandedFiles | None = None
    ) -> DataFrame:
        """Read the collections in ``files`` from their paths, and the rest from the raw table."""
        landed_files = {
            name: paths for name, paths in (files or {}).items() if name in self.names
        }
        dfs = [
            self._read_files(spark, name, paths) for name, paths in landed_files.items()
        ]
        if remaining_names := [name for name in self.names if name not in landed_files]:
            dfs.append(self._read_table(spark, data_dir, remaining_names))
        return union_by_name(dfs)

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None
    ) -> DataFrame:
        """Stream the collections from the raw table as new files arrive."""
        df = stream_table(spark, data_dir, self.table, files_per_batch)
        return (
            df.filter(col("source_name").isin(*self.names)) if self.collections else df
        )

    def _read_table(
        self, spark: SparkSession, data_dir: str, names: list[str]
    ) -> DataFrame:
        if not self.columns:
            df = spark.read.parquet(table_path(data_dir, self.table), mergeSchema=True)
            df = readers.select_and_cast(
                df, dict.fromkeys(df.columns, "string"), self.table
            )
        elif not self.collections:
            df = read_table(spark, data_dir, self.table, self.columns)
        else:
            df = read_table(spark, data_dir, self.table, ["source_name", *self.columns])
        is_selected = col("source_name").isin(names) if self.collections else lit(True)
        readers.require_columns_in_every_file(
            df.filter(is_selected | is_selected.isNull()), df.columns
        )
        return df.filter(is_selected)

    def _read_files(
        self, spark: SparkSession, name: str, paths: readers.Paths
    ) -> DataFrame:
        schema = {column: TABLE_SCHEMAS[self.table][column] for column in self.columns}
        match self.landed_as:
            case "csv":
                df = readers.read_csv(spark, paths, self.columns, self.aliases)
            case "records":
                df = readers.read_records(spark, paths, schema)
            case "corpus":
                df = readers.read_corpus(spark, paths)
            case "parquet":
                df = readers.read_parquet(spark, paths, schema)
            case "lines":
                df = readers.read_dialogues(spark, paths)
        return df.withColumn("source_name", lit(name)) if self.collections else df
