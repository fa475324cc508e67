"""Read and write cases as CSV: ``layout=<layout>/dataset=<dataset>/variant=<variant>/part-*.csv``."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from casewright.schema import (
    CASE_FIELDS,
    LAYOUTS,
    OUTPUT_KEY,
    DataError,
    require_columns,
)
from casewright.sources.files import extract_partition_value, scan_csv
from casewright.sources.folders import Folder, escape_glob

# Header row, LF line endings, minimal quoting, quotes escaped by doubling, and untrimmed values.
CSV_WRITE_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The characters that Spark escapes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{[\]^]""")


def get_sort_columns(layout: str, order_by: Sequence[str]) -> list[str]:
    """Return the layout's columns, ``order_by`` first, so that only identical rows tie."""
    require_columns(CASE_FIELDS, order_by, "a case")
    columns = LAYOUTS[layout]
    return [name for name in dict.fromkeys([*order_by, *columns]) if name in columns]


def write_case_files(
    cases: DataFrame, root: str, layout: str, order_by: Sequence[str] = ()
) -> None:
    """Write cases in one layout, partitioned by dataset and variant.

    By default there is no shuffle, so a skewed partition is written by many tasks. ``order_by``
    adds one range shuffle to make the row order deterministic across the files in name order.
    """
    if order_by:
        cases = cases.orderBy(*OUTPUT_KEY, *get_sort_columns(layout, order_by))
    writer = cases.selectExpr(*OUTPUT_KEY, *LAYOUTS[layout]).write
    writer.partitionBy(*OUTPUT_KEY).options(**CSV_WRITE_OPTIONS).csv(
        f"{root}/layout={layout}"
    )


def _format_partition_dir(column: str, value: str) -> str:
    return f"{column}=" + _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )


def write_empty_outputs(
    spark: SparkSession, root: str, layout: str, output_keys: Iterable[tuple[str, str]]
) -> None:
    """Write a header-only file for each (dataset, variant) partition that does not exist."""
    folder = Folder(spark, f"{root}/layout={layout}")
    for output_key in output_keys:
        partition_dir = "/".join(map(_format_partition_dir, OUTPUT_KEY, output_key))
        if not folder.exists(partition_dir):
            folder.create_text(
                f"{partition_dir}/part-00000.csv", ",".join(LAYOUTS[layout]) + "\n"
            )


def read_case_files(spark: SparkSession, root: str) -> DataFrame:
    """Read a directory of case files, in any mix of layouts, into one DataFrame.

    Columns outside a file's layout are null. A file missing a column of its layout is rejected.
    """
    folder = Folder(spark, root)
    layouts = [name.removeprefix("layout=") for name in folder.glob("layout=*")]
    if not layouts:
        raise DataError(f"{folder.path} holds no layout folders")
    if unknown := [layout for layout in layouts if layout not in LAYOUTS]:
        raise DataError(f"{folder.path}/layout={unknown[0]} is not a known layout")

    def get_required_columns(file: str) -> Sequence[str]:
        return LAYOUTS[re.findall("/layout=([^/]*)", file)[-1]]

    def mask_by_layout(name: str) -> Column:
        matching_layouts = [
            layout for layout, columns in LAYOUTS.items() if name in columns
        ]
        return when(col("layout").isin(matching_layouts), col(name)).alias(name)

    paths = [escape_glob(f"{folder.path}/layout={layout}") for layout in layouts]
    partition_columns = {
        name: extract_partition_value(name) for name in ("layout", *OUTPUT_KEY)
    }
    cases = scan_csv(spark, paths, CASE_FIELDS, get_required_columns).withColumns(
        partition_columns
    )
    return cases.select(*OUTPUT_KEY, *map(mask_by_layout, CASE_FIELDS)).fillna(
        "", OUTPUT_KEY
    )
