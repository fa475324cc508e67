"""Diff two releases of cases by content rather than by ID.

Within each output, as many old and new cases as possible are matched one to one: first exact
matches on every field, then cases with the same cipher and prompt. Duplicates are only counted,
and cases sharing a prompt are matched by position, so no group is collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, size, when

from casewright.frames import create_empty_df, union_by_name
from casewright.functions.expressions import bind_once
from casewright.functions.json_text import compact_json
from casewright.functions.turns import parse_turns
from casewright.operators.grouping import aggregate_by
from casewright.operators.identity import explode_copies, with_group_offset
from casewright.operators.joins import join_dimension
from casewright.schema import CASE_FIELDS, OUTPUT_KEY, require_columns
from casewright.sources.folders import ScratchDir

CONTENT_COLUMNS = dict.fromkeys((*OUTPUT_KEY, *CASE_FIELDS), "string")

_PROMPT_KEY = "sha2(to_json(array(dataset, variant, cipher, prompt)), 256)"


def _normalize_for_comparison(cases: DataFrame) -> DataFrame:
    """Set empty and missing fields to null, and reserialize valid ``messages`` as compact JSON."""
    require_columns(cases.columns, [*OUTPUT_KEY, "prompt"], "a release")
    content = cases.select(*(name for name in CONTENT_COLUMNS if name in cases.columns))
    canonical_messages = bind_once(
        parse_turns("messages"), lambda t: when(size(t) > 0, compact_json(t))
    )
    return (
        union_by_name([create_empty_df(cases.sparkSession, CONTENT_COLUMNS), content])
        .withColumn(
            "messages",
            when(col("messages") > "", coalesce(canonical_messages, "messages")),
        )
        .selectExpr(
            *OUTPUT_KEY, *(f"nullif({name}, '') AS {name}" for name in CASE_FIELDS)
        )
    )


def count_case_copies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct case with its row count in each release, ``n_old`` and ``n_new``."""
    releases = [
        _normalize_for_comparison(old).withColumn("is_old", lit(True)),
        _normalize_for_comparison(new),
    ]
    count_exprs = {"n_old": "count(is_old)", "n_new": "count(*) - count(is_old)"}
    return aggregate_by(union_by_name(releases), list(CONTENT_COLUMNS), **count_exprs)


def build_changelog(case_counts: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return one row per added, removed or changed case.

    ``case_counts`` is the materialized result of :func:`count_case_copies`. Each output row has the
    output key, the ``change`` type, and the ``old`` and ``new`` case fields as structs. If the
    cases for a prompt can be matched in several ways, they are matched in order of content.
    """
    unmatched = case_counts.filter("n_old != n_new").selectExpr(
        *OUTPUT_KEY,
        f"if(prompt IS NULL, NULL, {_PROMPT_KEY}) AS key",
        "n_old > n_new AS is_old",
        "abs(n_old - n_new) AS copies",
        f"struct({', '.join(CASE_FIELDS)}) AS fields",
    )
    with_prompt = unmatched.filter("key IS NOT NULL")
    key_presence = aggregate_by(
        with_prompt, ["key"], is_on_both="bool_or(is_old) AND NOT bool_and(is_old)"
    )
    shared_keys = scratch.hold(key_presence.filter("is_on_both").select("key"))
    old_expr = "if(is_old, fields, NULL)"
    new_expr = "if(is_old, NULL, fields)"

    candidates = join_dimension(
        with_prompt, shared_keys, "key", "semi", salt_by=["fields"]
    )
    candidates = with_group_offset(
        scratch.hold(candidates), ["key", "is_old"], "fields", "copies"
    )
    pairs = aggregate_by(
        explode_copies(scratch.hold(candidates), "copies", "number"),
        [*OUTPUT_KEY, "key", expr("place + number")],
        old=f"max({old_expr})",
        new=f"max({new_expr})",
    )
    unpaired = join_dimension(
        with_prompt, shared_keys, "key", "anti", salt_by=["fields"]
    )
    unpaired = explode_copies(
        union_by_name([unpaired, unmatched.filter("key IS NULL")]), "copies", "number"
    )
    unpaired = unpaired.selectExpr(
        *OUTPUT_KEY, f"{old_expr} AS old", f"{new_expr} AS new"
    )
    change_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return union_by_name([pairs, unpaired]).selectExpr(
        *OUTPUT_KEY, f"{change_expr} change", "old", "new"
    )


def summarize_changes(case_counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the old, new, unchanged, changed, removed and added cases for each output."""
    return aggregate_by(
        union_by_name([case_counts, changes]),
        OUTPUT_KEY,
        n_old="coalesce(sum(n_old), 0)",
        n_new="coalesce(sum(n_new), 0)",
        n_same="coalesce(sum(least(n_old, n_new)), 0)",
        **{
            f"n_{kind}": f"count_if(change = '{kind}')"
            for kind in ("changed", "removed", "added")
        },
    )
