"""Data quality jobs that check raw sources and logs for rows that would be lost or misread."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from casewright.frames import union_by_name
from casewright.functions import labels
from casewright.operators import validation
from casewright.operators.ciphers import measure_fidelity
from casewright.operators.grouping import aggregate_by, with_share
from casewright.operators.sizing import repartition_for_parallelism
from casewright.plans.building import recipes
from casewright.session import run_concurrently
from casewright.sources.collections import LandedFiles, Source
from casewright.sources.tables import read_tables

_RECODED_LABELS = (
    (recipes.TacticPrompts.source, "mitre_category", labels.tactic_name),
    (recipes.TacticPromptsByLanguage.source, "mitre_category", labels.tactic_name),
    (recipes.ViolationQuestions.source, "violation_type", labels.violation_name),
    (recipes.WrappedTasks.source, "prompt_type", labels.task_name),
)


def unmapped_labels(
    spark: SparkSession, data_dir: str, files: LandedFiles | None = None
) -> DataFrame:
    """List the source labels that have no mapping and would become null subcategories."""

    def count_source_labels(
        source: Source, label_col: str, map_label: Callable[[str], Column]
    ) -> DataFrame:
        return validation.count_labels(
            source.read(spark, data_dir, files), label_col, map_label
        )

    counts = union_by_name(
        run_concurrently(
            spark, *(partial(count_source_labels, *args) for args in _RECODED_LABELS)
        )
    )
    return (
        with_share(counts, ["source_name"], "n_rows")
        .filter("is_unmapped")
        .drop("is_unmapped")
    )


def language_slug_check(
    spark: SparkSession, data_dir: str, files: LandedFiles | None = None
) -> DataFrame:
    """Find language names whose slugs would drop rows or collide when partitioning by language."""
    sources = (
        recipes.TacticPromptsByLanguage.source,
        recipes.InjectionCasesByLanguage.source,
    )
    translated_dfs = run_concurrently(
        spark, *(partial(source.read, spark, data_dir, files) for source in sources)
    )
    return validation.check_slugs(union_by_name(translated_dfs))


def source_row_accounting(
    spark: SparkSession, data_dir: str, files: LandedFiles | None = None
) -> DataFrame:
    """Reconcile the rows read, kept, dropped and quarantined by each job that filters rows."""

    def count_rows(recipe: recipes.Recipe) -> DataFrame:
        return aggregate_by(
            recipe.read(spark, data_dir, files),
            [],
            n_read="count(*)",
            n_kept=f"count_if({recipe.keep})",
            n_quarantined=f"count_if({recipe.quarantine})",
        ).selectExpr(
            f"'{recipe.name}' AS job",
            "n_read",
            "n_kept",
            "n_read - n_kept - n_quarantined AS n_dropped",
            "n_quarantined",
        )

    filtering_recipes = [
        recipe for recipe in recipes.RECIPES if recipe.keep != recipes.Recipe.keep
    ]
    return union_by_name(
        run_concurrently(
            spark, *(partial(count_rows, recipe) for recipe in filtering_recipes)
        )
    )


def cipher_fidelity(
    spark: SparkSession, data_dir: str, files: LandedFiles | None = None
) -> DataFrame:
    """Count the prompts that stay unobfuscated, round-trip or fail, per language and cipher."""
    recipe = recipes.CipheredPrompts()
    prompts = recipe.plain_prompts(recipe.read(spark, data_dir, files)).filter(
        "prompt IS NOT NULL"
    )
    prompt_counts = aggregate_by(prompts, ["lang", "prompt"], copies="count(*)")
    return measure_fidelity(
        recipe.encipher(repartition_for_parallelism(prompt_counts)).withColumnRenamed(
            "lang", "variant"
        )
    )


def log_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late-arriving and orphaned rows per day in the response and verdict logs."""
    cases, responses, verdicts = read_tables(
        spark, data_dir, "published_cases", "model_responses", "judge_verdicts"
    )
    case_ids = cases.select("case_id")
    response_ids = responses.select("response_id").distinct()
    counts_by_log = {
        "responses": validation.check_log_integrity(
            responses, "response_id", "responded_at", case_ids
        ),
        "verdicts": validation.check_log_integrity(
            verdicts, "verdict_id", "judged_at", response_ids
        ),
    }
    reports = [
        counts.selectExpr(f"'{log_name}' AS log_name", "*")
        for log_name, counts in counts_by_log.items()
    ]
    return union_by_name(reports)
