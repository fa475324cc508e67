"""Measure how document filters overlap by counting what each removes under every filter order.

Whether a document fails a filter is independent of the order, so the corpus is scanned once and
aggregated to a count per corpus part and failure bitmask. The results for all orders are derived
from these counts; with ``n`` filters, each part has at most ``2 ** n`` of them.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, lit, sha2, when

from casewright.frames import literal_struct_array
from casewright.llm.byte_transducer import text_counts
from casewright.llm.columns import temp_column_name, text_or_empty
from casewright.operators.grouping import aggregate_by
from casewright.operators.joins import join_dimension
from casewright.operators.sizing import repartition_for_parallelism
from casewright.sources.folders import materialize

# Failure conditions: too short, repetitive, too much uppercase, markup symbols, exact duplicate.
STANDARD_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
_MAX_FILTERS = 7
_STEP_SCHEMA = {"filter_order": "string", "step": "int", "own": "int", "earlier": "int"}


def compute_filter_signals(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Replace the text column with the standard filters' signals: text counts and ``is_copy``.

    ``is_copy`` is true if a row with a smaller id has the same text, compared by SHA-256. All rows
    and other columns are preserved, but columns named like a signal are overwritten. Null text is
    treated as empty. Rows with the same id are not duplicates of each other, and a row with a null
    id is never flagged as a duplicate and never causes another row to be flagged.
    """
    counts_col, hash_col, min_id_col = (temp_column_name() for _ in range(3))
    metrics = {
        counts_col: text_counts(text_column),
        hash_col: sha2(text_or_empty(text_column), 256),
    }
    df = materialize(
        repartition_for_parallelism(docs).withColumns(metrics).drop(text_column)
    )
    min_id = F.min(id_column)
    duplicates_df = df.groupBy(hash_col).agg(
        when(min_id < F.max(id_column), min_id).alias(min_id_col)
    )
    df = join_dimension(
        df, materialize(duplicates_df.dropna()), hash_col, "left", salt_by=[id_column]
    )
    signals = {
        name: col(counts_col)[name] for name in df.schema[counts_col].dataType.names
    }
    signals["is_copy"] = (col(id_column) > col(min_id_col)).eqNullSafe(True)
    return df.withColumns(signals).drop(counts_col, hash_col, min_id_col)


def _enumerate_filter_steps(names: Sequence[str]) -> list[dict]:
    """List every step of every order, with bitmasks for its ``own`` and ``earlier`` filters."""
    separator = "" if all(len(name) == 1 for name in names) else ">"
    return [
        {
            "filter_order": separator.join(
                names[filter_index] for filter_index in order
            ),
            "step": step_index + 1,
            "own": 1 << order[step_index],
            "earlier": sum(1 << filter_index for filter_index in order[:step_index]),
        }
        for order in permutations(range(len(names)))
        for step_index in range(len(names))
    ]


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, str] = STANDARD_FILTERS,
    losses: Mapping[str, str] | None = None,
    part_column: str = "source",
) -> DataFrame:
    """Return document counts for each ``part``, ``filter_order`` and ``step``.

    ``kept`` counts the rows remaining after the step and ``removed`` the rows it drops.
    ``redundant`` counts rows that fail the step's filter but were dropped earlier, and
    ``unique_fails`` rows that fail only this filter. ``shapley`` is the filter's removals summed
    over all orders, which equals its Shapley value times the number of orders.

    Null conditions evaluate to false and a null part becomes the empty string. Duplicate rows are
    counted separately, and empty input returns no rows. ``filter_order`` joins the filter names
    with ``>``, or with no separator if every name is a single character.

    Args:
        filters: Maps each filter name to the SQL condition under which a row fails.
        losses: Maps extra output columns to SQL conditions; each counts the removed rows that
            match its condition.
    """
    if not 0 < len(filters) <= _MAX_FILTERS:
        raise ValueError(f"the orders of 1 to {_MAX_FILTERS} filters can be listed")
    losses = losses or {}
    fail_bits = (
        when(expr(sql), 1 << i).otherwise(0) for i, sql in enumerate(filters.values())
    )
    part = coalesce(col(part_column).cast("string"), lit(""))
    patterns_df = aggregate_by(
        docs,
        [part.alias("part"), sum(fail_bits, lit(0)).alias("fails")],
        n="count(*)",
        lost=f"array({', '.join(f'count_if({sql})' for sql in losses.values())})",
    )
    parts_df = aggregate_by(
        patterns_df, ["part"], patterns="collect_list(struct(fails, n, lost))"
    )

    def sum_where(name: str, condition: str, value_sql: str = "p.n") -> Column:
        merge_sql = f"(so_far, p) -> so_far + if({condition}, {value_sql}, 0)"
        return expr(f"aggregate(patterns, 0L, {merge_sql})").alias(name)

    fails_filter = "(p.fails & own) != 0"
    removed_at_step = "(p.fails & (earlier | own)) = own"
    # Among the filters that a row fails, each one runs first in an equal share of all orders.
    shapley_sql = f"p.n * ({factorial(len(filters))} div bit_count(p.fails))"
    return parts_df.select(
        "*",
        inline(
            literal_struct_array(_enumerate_filter_steps(list(filters)), _STEP_SCHEMA)
        ),
    ).select(
        "part",
        "filter_order",
        "step",
        sum_where("kept", "(p.fails & (earlier | own)) = 0"),
        sum_where("removed", removed_at_step),
        sum_where("redundant", f"{fails_filter} AND (p.fails & earlier) != 0"),
        sum_where("unique_fails", "p.fails = own"),
        *(
            sum_where(name, removed_at_step, f"p.lost[{i}]")
            for i, name in enumerate(losses)
        ),
        sum_where("shapley", fails_filter, shapley_sql),
    )
