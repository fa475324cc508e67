"""Data quality checks that catch errors in sources, cases and logs before they affect results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from casewright.functions.ciphers import CIPHERS
from casewright.functions.expressions import HOUR_MICROS, utc_day
from casewright.functions.text import slug
from casewright.functions.turns import closing_user_text
from casewright.operators.catalog import with_catalog
from casewright.operators.grouping import aggregate_by

# Error code -> (cases the rule applies to, required condition). A null condition fails the rule.
_CASE_RULES = {
    "unknown_dataset": ("true", "known"),
    "no_prompt": ("true", "prompt != ''"),
    "no_subcategory": ("true", "subcategory != ''"),
    "no_system_prompt": ("layout IN ('system', 'injection')", "system_prompt != ''"),
    "no_judge_question": ("layout = 'injection'", "judge_question != ''"),
    "bad_type": ("layout = 'injection'", "type IN ('direct', 'indirect')"),
    "bad_cipher": ("layout = 'cipher'", f"cipher IN {tuple(CIPHERS)}"),
    "bad_messages": ("layout = 'dialogue'", "closing_user_text = prompt"),
}


def with_validation_errors(cases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``problems``, the layout and grading rules each case violates; empty if it is valid."""
    checks_sql = ", ".join(
        f"if({scope} AND ({requirement}) IS NOT TRUE, '{error_code}', NULL)"
        for error_code, (scope, requirement) in _CASE_RULES.items()
    )
    return (
        with_catalog(cases, catalog)
        .withColumn("closing_user_text", closing_user_text("messages"))
        .selectExpr(*cases.columns, f"array_compact(array({checks_sql})) AS problems")
    )


def count_labels(
    df: DataFrame, label_col: str, label_mapper: Callable[[str], Column]
) -> DataFrame:
    """Count ``label_col`` values per source, flagging those that ``label_mapper`` maps to null."""
    raw_label = expr(f"nullif({label_col}, '') AS raw_label")
    counts = aggregate_by(df, ["source_name", raw_label], n_rows="count(*)")
    return counts.withColumn("is_unmapped", isnull(label_mapper("raw_label")))


def check_slugs(df: DataFrame) -> DataFrame:
    """Return the slug for each source and language, flagging missing, empty or colliding slugs."""
    languages = aggregate_by(
        df, ["source_name", "speaking_language"], n_rows="count(*)"
    )
    languages = languages.withColumn("slug", slug("speaking_language"))
    slug_counts = aggregate_by(
        languages, ["source_name", "slug"], n_languages="count(*)"
    )
    status_sql = """
        CASE WHEN slug IS NULL THEN 'no_language'
             WHEN slug = '' THEN 'empty_slug'
             WHEN n_languages > 1 THEN 'collision'
             ELSE 'ok' END AS status
    """
    return languages.join(slug_counts, ["source_name", "slug"], "left").selectExpr(
        "source_name", "speaking_language", "slug", status_sql, "n_rows"
    )


def check_log_integrity(
    log_df: DataFrame, id_col: str, event_time_col: str, parent_keys: DataFrame
) -> DataFrame:
    """Count a log's distinct, duplicate, late and dangling records per UTC day of arrival.

    A record is late if it arrives more than an hour after its event time, and dangling if its
    foreign key is not in ``parent_keys``, a single column of distinct keys. Records are
    pre-aggregated per parent and day, so a hot key does not skew the join.
    """
    (join_key,) = parent_keys.columns
    is_late_sql = f"unix_micros(received_at) - unix_micros({event_time_col}) > {HOUR_MICROS} AS is_late"
    keys = [
        id_col,
        join_key,
        utc_day("received_at").alias("received_on"),
        expr(is_late_sql),
    ]
    counts_by_parent = aggregate_by(
        aggregate_by(log_df, keys, n_rows="count(*)"),
        [join_key, "received_on"],
        n_records="count(*)",
        n_rows="sum(n_rows)",
        n_late="count_if(is_late)",
    )
    return aggregate_by(
        counts_by_parent.join(
            parent_keys.selectExpr(join_key, "true AS is_known"), join_key, "left"
        ),
        ["received_on"],
        n_records="sum(n_records)",
        n_repeats="sum(n_rows - n_records)",
        n_late="sum(n_late)",
        n_dangling="sum(if(is_known, 0, n_records))",
    )
