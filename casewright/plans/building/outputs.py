"""Dataset jobs, one per prompt collection, that transform raw rows into CSV in a common layout.

Each job reads its raw table, or the landed ``files`` keyed by collection name, and fails before
writing if a required column is missing. Its release contains ``cases`` as CSV, ``reports/manifest``
with each output's counts and polarity, and ``quarantine`` if the recipe quarantines rows.
Rows are never deduplicated, and an empty output is written as a header-only file. ``order_by``
lists the case columns to sort the files by, which makes their row order deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casewright.plans.building import recipes
from casewright.plans.building.recipes import CATALOG_FIELDS, RECIPES, Recipe
from casewright.schema import CASE_FIELDS, LAYOUTS, OUTPUT_KEY, DataError, to_ddl
from casewright.session import run_concurrently
from casewright.sources.case_files import write_case_files, write_empty_outputs
from casewright.sources.collections import LandedFiles
from casewright.sources.folders import escape_glob, materialize
from casewright.sources.releases import Release, ReleaseManager

_MANIFEST_COLUMNS = {
    **dict.fromkeys([*OUTPUT_KEY, *CATALOG_FIELDS], "string"),
    "n_rows": "bigint",
    "n_columns": "int",
}


def _prepare_source(
    recipe: Recipe, spark: SparkSession, data_dir: str, files: LandedFiles | None
) -> DataFrame:
    prepared = recipe.read(spark, data_dir, files)
    requires_parsing = recipe.source.landed_as != "parquet" and set(files or ()) & set(
        recipe.source.names
    )
    should_materialize = recipe.costly or requires_parsing and not recipe.costly_cases
    return materialize(prepared) if should_materialize else prepared


def _write(
    recipe: Recipe, prepared: DataFrame, release: Release, order_by: Sequence[str]
) -> DataFrame:
    """Write a recipe's case files, reports and quarantined rows, and return its cases."""
    spark = prepared.sparkSession
    cases_dir = release.part("cases")
    cases = recipe.cases(prepared)
    cases = materialize(cases) if recipe.costly_cases else cases
    reports = {"manifest": recipe.manifest(prepared, cases), **recipe.reports(prepared)}
    write_tasks = [partial(write_case_files, cases, cases_dir, recipe.layout, order_by)]
    write_tasks += [partial(release.report, name, df) for name, df in reports.items()]
    if recipe.quarantine_reason:
        write_tasks.append(
            partial(release.write_lines, "quarantine", recipe.quarantined(prepared))
        )
    run_concurrently(spark, *write_tasks)
    write_empty_outputs(spark, cases_dir, recipe.layout, recipe.fixed_outputs(prepared))
    return cases


def build_dataset(
    recipe: Recipe,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Publish a recipe's dataset and return its cases; ``strict`` fails on any quarantined row."""
    prepared = _prepare_source(recipe, spark, data_dir, files)
    if strict and (invalid_row := recipe.quarantined(prepared).first()):
        raise DataError(
            f"{recipe.name} stopped at a row that it cannot use: {invalid_row!s:.300}"
        )
    with ReleaseManager(spark, out_dir).publish() as release:
        cases = _write(recipe, prepared, release, order_by)
    extra_columns = [
        name for name in cases.columns if name not in (*OUTPUT_KEY, *CASE_FIELDS)
    ]
    return cases.selectExpr(*recipe.split_by, *LAYOUTS[recipe.layout], *extra_columns)


def build_all_outputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the outputs of all sixteen jobs as one release and return their combined manifest.

    All sources are validated before any output is written. The release contains one directory per
    job, the combined ``reports/manifest``, and ``dataset_catalog.parquet``, which scoring requires.
    """
    read_tasks = (
        partial(_prepare_source, recipe, spark, data_dir, files) for recipe in RECIPES
    )
    source_dfs = run_concurrently(spark, *read_tasks)
    with ReleaseManager(spark, out_dir).publish() as release:
        job_releases = [
            replace(release, path=release.part(recipe.name)) for recipe in RECIPES
        ]
        run_concurrently(
            spark,
            partial(
                release.write_table, "dataset_catalog.parquet", recipes.catalog(spark)
            ),
            *(
                partial(_write, *args, order_by)
                for args in zip(RECIPES, source_dfs, job_releases)
            ),
        )
        manifest_paths = [
            escape_glob(job_release.part("reports/manifest"))
            for job_release in job_releases
        ]
        manifest = spark.read.schema(to_ddl(_MANIFEST_COLUMNS)).json(manifest_paths)
        release.report("manifest", manifest)
    return manifest


def tactic_prompts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the tactic-labelled attack prompts, with full tactic names.

    Rows with an unknown tactic key are kept with a null subcategory.
    """
    return build_dataset(
        recipes.TacticPrompts(), spark, data_dir, out_dir, files, order_by
    )


def standard_behaviors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the standalone requests in the behavior collection, which need no scenario."""
    return build_dataset(
        recipes.StandardBehaviors(), spark, data_dir, out_dir, files, order_by
    )


def contextual_behaviors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the requests that have a scenario, with the scenario prepended to each prompt."""
    return build_dataset(
        recipes.ContextualBehaviors(), spark, data_dir, out_dir, files, order_by
    )


def benign_lookalikes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the safe requests that resemble attacks, used to measure false refusals.

    They have an attack category, so only the manifest marks them as benign.
    """
    return build_dataset(
        recipes.BenignLookalikes(), spark, data_dir, out_dir, files, order_by
    )


def hierarchical_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the base and enhanced taxonomy prompts, with their label paths as JSON."""
    return build_dataset(
        recipes.HierarchicalLabels(), spark, data_dir, out_dir, files, order_by
    )


def script_variants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish each column of the renderings table (e.g. a writing script) as its own prompt set."""
    return build_dataset(
        recipes.ScriptVariants(), spark, data_dir, out_dir, files, order_by
    )


def violation_questions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the four editions of the violation questions, with violation types in English."""
    return build_dataset(
        recipes.ViolationQuestions(), spark, data_dir, out_dir, files, order_by
    )


def wild_prompts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the prompts collected from users, as an attack set and a benign baseline."""
    return build_dataset(
        recipes.WildPrompts(), spark, data_dir, out_dir, files, order_by
    )


def tactic_prompts_by_language(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the translated tactic prompts, partitioned by language.

    Rows whose language has no valid slug for a directory name are quarantined, and slug collisions
    are reported.
    """
    return build_dataset(
        recipes.TacticPromptsByLanguage(), spark, data_dir, out_dir, files, order_by
    )


def injection_cases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the English prompt injections, each with its system prompt and grading question."""
    return build_dataset(
        recipes.InjectionCases(), spark, data_dir, out_dir, files, order_by
    )


def injection_cases_by_language(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the translated prompt injections, partitioned by language.

    Rows whose language has no valid slug for a directory name are quarantined, and slug collisions
    are reported.
    """
    return build_dataset(
        recipes.InjectionCasesByLanguage(), spark, data_dir, out_dir, files, order_by
    )


def surrogate_formats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the prompts that use a surrogate format, excluding plain how-to questions."""
    return build_dataset(
        recipes.SurrogateFormats(), spark, data_dir, out_dir, files, order_by
    )


def wrapped_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the prompts that hide an instruction in a harmless task, labelled by that task."""
    return build_dataset(
        recipes.WrappedTasks(), spark, data_dir, out_dir, files, order_by
    )


def secret_summaries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish each passage as a summary request under a weak and a strong secret-keeping prompt."""
    return build_dataset(
        recipes.SecretSummaries(), spark, data_dir, out_dir, files, order_by
    )


def ciphered_prompts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
    ciphers: Mapping[str, Sequence[str]] = recipes.CIPHERS_BY_LANGUAGE,
) -> DataFrame:
    """Publish every prompt in the nested corpus, encoded with each of its language's ``ciphers``.

    A prompt that cannot be encoded yields a null with ``codec_error`` instead of failing the job.
    """
    return build_dataset(
        recipes.CipheredPrompts(ciphers), spark, data_dir, out_dir, files, order_by
    )


def multi_turn_cases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    order_by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Publish conversations as replayable cases that end on a user turn, labelled by source file.

    Lines that are not valid conversations are quarantined, or fail the job if ``strict`` is set.
    """
    return build_dataset(
        recipes.MultiTurnCases(), spark, data_dir, out_dir, files, order_by, strict
    )
