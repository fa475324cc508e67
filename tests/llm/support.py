"""Small synthetic corpora and helpers for building test tables from them."""

import random
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from statistics import median

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from casewright.session import unless_set

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34",
    "a\x00b  c d 😀",
    "y" * 700_000,
]


def table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = DOCS_SCHEMA
) -> DataFrame:
    schema = to_arrow_schema(DataType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def write_data_dir(
    output_dir: Path, documents: list[dict], labels: Iterable[dict] = ()
) -> str:
    """Write both tables as Parquet and return the directory path. Missing columns are null."""
    output_dir.mkdir(exist_ok=True)
    for name, rows, ddl in (
        ("documents", documents, f"{DOCS_SCHEMA}, lang string, source string"),
        ("labels", list(labels), "doc_id long, quality int, toxic int"),
    ):
        schema = to_arrow_schema(DataType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def make_skewed_docs(spark: SparkSession) -> DataFrame:
    """Build 6,000 documents that share one line; a third are duplicates of a single row."""
    ids_df = spark.range(0, 6_000, 1, 32).selectExpr("if(id % 3 = 0, 7, id) AS doc_id")
    unique_line_sql = (
        "repeat(translate(string(doc_id), '0123456789', 'abcdefghij') || ' ', 20)"
    )
    return ids_df.selectExpr(
        "doc_id", f"{unique_line_sql} || '\\n{prose(0, 15)}' AS text"
    )


@contextmanager
def fixed_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", number)
    try:
        with unless_set(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def assert_balanced_partitions(df: DataFrame, expected_count: int) -> None:
    """Assert the row count, and that no output partition exceeds twice the median size."""
    rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
    sizes = Counter(row.task for row in rows).values()
    assert sum(sizes) == expected_count and max(sizes) <= 2 * median(sizes), sorted(
        sizes
    )


def prose(seed: int, n_words: int, vocab_size: int = 50_000) -> str:
    """Generate text of random alphabetic words. Different seeds share no passages."""
    rng = random.Random(seed)
    to_letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words)).translate(
        to_letters
    )
