"""Helpers for building small test data directories and comparing results."""

import csv
import json
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from casewright.schema import TABLE_SCHEMAS
from casewright.sources.folders import Folder

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
    "map<string,array<string>>": pa.map_(pa.string(), pa.list_(pa.string())),
}


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after 2025-03-20 00:00 UTC."""
    return datetime(2025, 3, 20, tzinfo=UTC) + timedelta(hours=hours)


def append_rows(data_dir: Path, **tables: Iterable[dict] | pa.Table) -> str:
    """Append a Parquet part file to each given table; missing columns are null."""
    for table_name, rows in tables.items():
        if not isinstance(rows, pa.Table):
            schema = pa.schema(
                {
                    column: _ARROW_TYPES[dtype]
                    for column, dtype in TABLE_SCHEMAS[table_name].items()
                }
            )
            rows = pa.Table.from_pylist(list(rows), schema)
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        pq.write_table(rows, table_dir / ".draft")
        (table_dir / ".draft").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def load(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        result = connection.sql(sql).to_arrow_table()
    utc_fields = [
        (
            field.with_type(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in result.schema
    ]
    return result.cast(pa.schema(utc_fields))


def records(rows: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def _sort_key(row: dict) -> str:
    exact_values = {
        name: value
        for name, value in row.items()
        if not isinstance(value, float | None)
    }
    return str([(name, str(exact_values[name])) for name in sorted(exact_values)])


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert rows match in any order (floats within ``tolerance``), and that table columns match."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual, expected = (
        sorted(records(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                is_equal = math.isclose(
                    actual_row[name], value, rel_tol=tolerance, abs_tol=1e-14
                )
            else:
                is_equal = actual_row[name] == value
            assert (
                is_equal
            ), f"{name} differs:\n got    {actual_row!r:.600}\n wanted {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_latest_release(out_dir: Path) -> Path:
    commit_markers = out_dir.glob("release=*/_RELEASE.json")
    return max(
        (marker.parent for marker in commit_markers),
        key=lambda path: int(path.name.split("=")[1]),
    )


def notes(out_dir: Path) -> dict:
    return json.loads((get_latest_release(out_dir) / "_RELEASE.json").read_bytes())


def read_json_lines(directory: Path) -> list[dict]:
    files = directory.rglob("part-*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def read_csv_records(directory: Path) -> list[dict]:
    """Read CSV files without Spark, treating empty cells as null."""
    csv.field_size_limit(1 << 30)
    rows = []
    for file in sorted(directory.rglob("part-*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return [{name: cell or None for name, cell in row.items()} for row in rows]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows decoded by file scans, before any filter, when ``df`` was collected."""

    def sum_scan_rows(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        children = plan.children()
        if node_type == "FileSourceScanExec":
            return plan.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(plan.plan())
        return sum(sum_scan_rows(children.apply(i)) for i in range(children.size()))

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffles in the query plan whose input includes ``column``."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))


@contextmanager
def stop_before_finishing(release: str) -> Iterator[None]:
    """Inject a failure between writing and committing ``release``, and expect the job to raise."""
    original_create_text = Folder.create_text_atomically

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if f"{release}/" in f"{folder.path}/{name}":
            raise InterruptedError("stopped by the test")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text_atomically", create_text_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
