"""Descriptions of a collection of cases: sizes, labels and lengths."""

from pyspark.sql import DataFrame

from casewright.functions.labels import parse_label_path
from casewright.operators.grouping import measure, with_share
from casewright.schema import OUTPUT_KEY

LABEL_LEVELS = ("level_1", "level_2", "level_3")

# 2^14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14
_QUANTILE_ACCURACY = 2_000


def with_label_levels(rows: DataFrame) -> DataFrame:
    """Parse the list printed in ``subcategory`` into its ``depth`` and its first three levels."""
    levels = (
        f"get(_path, {place}) AS {name}" for place, name in enumerate(LABEL_LEVELS)
    )
    parsed = rows.withColumn("_path", parse_label_path("subcategory"))
    return parsed.selectExpr(*rows.columns, "size(_path) AS depth", *levels)


def summarize(cases: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per dataset of either table, with its sizes, labels, system prompts and grading."""
    # A variant has several system prompts exactly if their least and greatest hash differ.
    hashed = cases.selectExpr(
        "*", "if(system_prompt IS NULL, NULL, xxhash64(system_prompt)) AS h"
    )
    files = measure(
        hashed,
        OUTPUT_KEY,
        n="count(*)",
        several="min(h) != max(h)",
        has_messages="count(messages) > 0",
    )
    sizes = measure(
        files,
        ["dataset"],
        n_files="count(*)",
        n_rows="sum(n)",
        min_rows="min(n)",
        max_rows="max(n)",
        several="bool_or(several)",
        has_messages="bool_or(has_messages)",
    )
    labels = measure(cases, ["dataset"], n_subcategories="count(DISTINCT subcategory)")
    return (
        catalog.join(sizes.join(labels, "dataset"), "dataset", "full")
        .fillna(
            {"n_files": 0, "n_rows": 0, "n_subcategories": 0, "has_messages": False}
        )
        .selectExpr(
            "dataset",
            "polarity",
            "regime",
            "n_files",
            "n_rows",
            "min_rows",
            "max_rows",
            "n_subcategories",
            "CASE several WHEN true THEN 'per_row' WHEN false THEN 'fixed' ELSE 'none' END"
            " AS system_prompts",
            "has_messages",
        )
    )


def label_distribution(cases: DataFrame) -> DataFrame:
    """How each output's cases spread over subcategories, and how many lack a prompt."""
    counts = measure(
        cases,
        [*OUTPUT_KEY, "subcategory"],
        n_rows="count(*)",
        n_no_prompt="count_if(coalesce(prompt, '') = '')",
    )
    return with_share(counts, OUTPUT_KEY, "n_rows")


def sketch_distinct_values(cases: DataFrame) -> DataFrame:
    """Estimate distinct texts per dataset and, in a row with a null dataset, overall.

    The table is read once: the total is the union of each dataset's HyperLogLog sketches.
    """
    columns = {
        "distinct_prompts": "prompt",
        "distinct_system_prompts": "system_prompt",
        "distinct_subcategories": "subcategory",
    }
    # Sketches skip empty strings, so they are fed hashes instead.
    sketches = {
        name: f"hll_sketch_agg(if({text} IS NULL, NULL, xxhash64({text})), {_SKETCH_PRECISION})"
        for name, text in columns.items()
    }
    by_dataset = measure(cases, ["dataset"], n_rows="count(*)", **sketches)
    merged = {name: f"hll_union_agg({name})" for name in columns}
    total = measure(by_dataset, [], n_rows="coalesce(sum(n_rows), 0)", **merged)
    return by_dataset.unionByName(total, allowMissingColumns=True).selectExpr(
        "dataset",
        "n_rows",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in columns),
    )


def sketch_request_lengths(cases: DataFrame) -> DataFrame:
    """Exact totals and approximate quantiles of request length, per dataset and cipher."""
    length = "coalesce(length(system_prompt), 0L) + coalesce(length(messages), length(prompt), 0L)"
    sketched = measure(
        cases.selectExpr("dataset", "cipher", f"{length} AS chars"),
        ["dataset", "cipher"],
        n_cases="count(*)",
        total_chars="sum(chars)",
        max_chars="max(chars)",
        q=f"percentile_approx(chars, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    )
    return sketched.selectExpr("*", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99").drop(
        "q"
    )
