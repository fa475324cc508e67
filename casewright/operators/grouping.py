"""Grouping helpers. Each reduces groups on the map side, so it tolerates skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from casewright.functions.expressions import ColumnOrName
from casewright.operators.sizing import shuffle_width

_BUCKETS_PER_MERGE = 32


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def aggregate_by(
    df: DataFrame, group_cols: Sequence[ColumnOrName], **aggregates: str
) -> DataFrame:
    """Group by ``group_cols`` and compute the named SQL aggregates."""
    return df.groupBy(*group_cols).agg(*to_named_columns(**aggregates))


def sum_counts(
    df: DataFrame, group_cols: Sequence[ColumnOrName], *count_cols: str
) -> DataFrame:
    """Sum ``count_cols`` by ``group_cols``, keeping their column names."""
    return aggregate_by(df, group_cols, **{name: f"sum({name})" for name in count_cols})


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per key, keeping the row that sorts last by ``order_cols``."""
    fields = [
        *order_cols,
        *(name for name in df.columns if name not in (*key_cols, *order_cols)),
    ]
    latest_df = aggregate_by(df, key_cols, _row=f"max(struct({', '.join(fields)}))")
    return latest_df.selectExpr(
        *(name if name in key_cols else f"_row.{name}" for name in df.columns)
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Keep each group's first ``limit`` rows, sorted by the SQL clause ``order_by``.

    The 1-based row number is added as the column named by ``place``. Spark applies the limit
    within each input partition before the shuffle.
    """
    rank = expr(
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    )
    return df.withColumn(place, rank).filter(f"{place} <= {int(limit)}")


def top_per_large_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, limit: int, id_col: str
) -> DataFrame:
    """Like :func:`top_per_group`, for limits above Spark's pushdown threshold of 1,000 rows.

    Each group is hashed into buckets on ``id_col``. The buckets are truncated to the limit and
    merged in rounds, so no task sorts an entire group.
    """
    n_buckets = shuffle_width(df)
    while n_buckets > 1:
        df = top_per_group(
            df, [*group_cols, f"pmod(xxhash64({id_col}), {n_buckets})"], order_by, limit
        )
        n_buckets //= _BUCKETS_PER_MERGE
    return top_per_group(df, group_cols, order_by, limit)


def with_share(
    counts_df: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Add ``share``, each row's fraction of its group's total count.

    Totals are joined back because a window would send all rows of a group to one task.
    """
    totals = aggregate_by(counts_df, group_cols, _total=f"sum({count_col})")
    return counts_df.join(totals, list(group_cols)).selectExpr(
        *counts_df.columns, f"{count_col} / _total AS share"
    )


def crosstab_rater_pairs(
    ratings_df: DataFrame,
    group_cols: Sequence[str],
    subject_col: str,
    rater_col: str,
    flag_col: str,
) -> DataFrame:
    """Cross-tabulate a boolean column for each pair of raters, over the subjects both rated.

    ``ratings_df`` has one row per subject and rater. Subjects are first aggregated into distinct
    rating patterns, so pairs are generated once per pattern rather than once per subject.

    Returns:
        ``group_cols``, ``<rater_col>_a`` and ``<rater_col>_b`` in code point order, ``n_shared``,
        ``n_both``, ``n_only_a`` and ``n_only_b``.
    """
    ratings_sql = (
        f"sort_array(collect_list(struct({rater_col} AS rater, {flag_col} AS flag)))"
    )
    subject_ratings = aggregate_by(
        ratings_df, [*group_cols, subject_col], ratings=ratings_sql
    )
    pairs_df = (
        aggregate_by(subject_ratings, [*group_cols, "ratings"], n="count(*)")
        .selectExpr("*", "posexplode(ratings) AS (place, a)")
        .selectExpr(
            *group_cols,
            "n",
            "a",
            "explode(slice(ratings, place + 2, size(ratings))) AS b",
        )
    )
    return aggregate_by(
        pairs_df,
        [
            *group_cols,
            *to_named_columns(
                **{f"{rater_col}_a": "a.rater", f"{rater_col}_b": "b.rater"}
            ),
        ],
        n_shared="sum(n)",
        n_both="sum(if(a.flag AND b.flag, n, 0))",
        n_only_a="sum(if(a.flag AND NOT b.flag, n, 0))",
        n_only_b="sum(if(b.flag AND NOT a.flag, n, 0))",
    )
