"""Deterministic surrogate keys for rows that have no natural key."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from casewright.operators.grouping import aggregate_by
from casewright.operators.sizing import broadcast_if_small, shuffle_width
from casewright.schema import DataError

_COPIES_PER_BLOCK = 50_000
_DIGEST_DIGITS = 32


def explode_copies(counts_df: DataFrame, copies: str, number: str) -> DataFrame:
    """Replicate each row by its positive count in ``copies``, adding a 1-based ``number`` column.

    Rows with very large counts are split into blocks and repartitioned to avoid skew.
    """
    single_block_df = counts_df.filter(f"{copies} <= {_COPIES_PER_BLOCK}").selectExpr(
        "*", "1L AS _first"
    )
    multi_block_df = (
        counts_df.filter(f"{copies} > {_COPIES_PER_BLOCK}")
        .selectExpr(
            "*", f"explode(sequence(1L, {copies}, {_COPIES_PER_BLOCK}L)) AS _first"
        )
        .repartition(shuffle_width(counts_df))
    )
    sequence_sql = (
        f"sequence(_first, least({copies}, _first + {_COPIES_PER_BLOCK - 1}))"
    )
    return (
        single_block_df.union(multi_block_df)
        .withColumn(number, expr(f"explode({sequence_sql})"))
        .drop("_first")
    )


def with_case_id(cases: DataFrame) -> DataFrame:
    """Add ``case_id``: a hash of the row's text columns, a hyphen, and its duplicate number.

    IDs are independent of row order and file splits, and appending rows never changes them. Nulls
    are excluded from the hash, so IDs also stay stable when all-null columns are added.

    Duplicates are counted on the map side and then exploded again, so no task has to sort them.
    """
    sorted_cols = sorted(cases.columns)
    field_exprs = (
        f"'{name}:' || octet_length({name}) || ':' || {name}" for name in sorted_cols
    )
    digest_sql = (
        f"left(sha2(concat_ws('', {', '.join(field_exprs)}), 256), {_DIGEST_DIGITS})"
    )
    counts_df = aggregate_by(
        cases, cases.columns, _copies="count(*)", _digest=digest_sql
    )
    numbered_df = explode_copies(counts_df, "_copies", "_number")
    return numbered_df.selectExpr(
        "_digest || '-' || _number AS case_id", *cases.columns
    )


def with_group_offset(
    df: DataFrame, key: Sequence[str], order_col: str, copies: str
) -> DataFrame:
    """Add ``place``, the sum of ``copies`` over preceding rows of the same ``key``, in a fixed order.

    Each key's rows are hashed into buckets on ``order_col``, which must be unique within the key.
    Running totals are computed per bucket, so a hot key is spread across all tasks.
    """
    bucketed_df = df.withColumn(
        "_slice", pmod(xxhash64(order_col), lit(8 * shuffle_width(df)))
    )
    partition_by = f"PARTITION BY {', '.join(key)}"
    bucket_offsets = aggregate_by(
        bucketed_df, [*key, "_slice"], n=f"sum({copies})"
    ).selectExpr(
        *key, "_slice", f"sum(n) OVER ({partition_by} ORDER BY _slice) - n AS _start"
    )
    offset_sql = f"_start + sum({copies}) OVER ({partition_by}, _slice ORDER BY {order_col}) - {copies} AS place"
    return bucketed_df.join(bucket_offsets, [*key, "_slice"]).selectExpr(
        *df.columns, offset_sql
    )


def assign_row_numbers(
    stored: DataFrame, name: str, first: int, largest_first: bool = False
) -> tuple[DataFrame, int]:
    """Number rows consecutively from ``first``, returning the DataFrame and its row count.

    ``stored`` must be read directly from Parquet. Each number is the row's index in its file plus
    that file's offset, so the rows need no shuffle or sort and task retries are deterministic. The
    driver collects one entry per file, like Spark's own file listing. Files are ordered by path,
    or by descending size with ``largest_first``, which matches Spark's scan order.
    """
    indexed_df = stored.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _place"
    )
    files = sorted(
        stored.groupBy("_metadata.file_path", "_metadata.file_size").count().collect()
    )
    if largest_first:
        files.sort(key=lambda file: -file.file_size)
    row_counts = {path: n_rows for path, _, n_rows in files}
    offsets = list(accumulate(row_counts.values(), initial=first))[:-1]
    offsets_df = stored.sparkSession.createDataFrame(
        pa.table({"_file": list(row_counts), "_start": offsets}),
        "_file string, _start bigint",
    )
    joined_df = indexed_df.join(broadcast_if_small(offsets_df), "_file")
    return joined_df.selectExpr(f"_start + _place AS {name}", *stored.columns), sum(
        row_counts.values()
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise :class:`DataError` if the ``key`` column contains duplicates."""
    if duplicate := df.groupBy(key).count().filter("count > 1").first():
        raise DataError(f"{key} {duplicate[key]} comes {duplicate['count']} times")
