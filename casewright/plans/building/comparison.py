"""Jobs that diff the published cases against a fresh build to produce a changelog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casewright.frames import union_by_name
from casewright.operators.changelog import (
    CONTENT_COLUMNS,
    build_changelog,
    summarize_changes,
    count_case_copies,
)
from casewright.plans.building.recipes import RECIPES, Recipe
from casewright.schema import to_ddl
from casewright.session import run_concurrently
from casewright.sources.collections import LandedFiles
from casewright.sources.folders import ScratchDir, escape_glob
from casewright.sources.releases import ReleaseManager


def compare_cases(
    old: DataFrame, new: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Publish the ``changelog`` between any two case tables and return its ``summary``.

    The changelog is partitioned by change type: added, removed or changed. The summary is computed
    from the written changelog, so the two are always consistent.
    """
    spark = old.sparkSession
    with ReleaseManager(spark, out_dir).publish() as release, ScratchDir(
        spark
    ) as scratch:
        case_counts = scratch.hold(count_case_copies(old, new))
        changes = release.write_table(
            "changelog", build_changelog(case_counts, scratch), ["change"]
        )
        return release.write_table("summary", summarize_changes(case_counts, changes))


def _read_stored_cases(spark: SparkSession, path: str) -> DataFrame:
    """Read cases with an explicit schema so that partition values such as ``007`` stay strings."""
    stored_columns = spark.read.parquet(escape_glob(path)).columns
    columns = {
        name: dtype for name, dtype in CONTENT_COLUMNS.items() if name in stored_columns
    }
    return spark.read.schema(to_ddl(columns)).parquet(escape_glob(path))


def _build_current_cases(
    spark: SparkSession, data_dir: str, files: LandedFiles | None
) -> DataFrame:
    """Build the cases of all recipes, skipping ID assignment to avoid its shuffle."""

    def build_cases(recipe: Recipe) -> DataFrame:
        return recipe.cases(recipe.read(spark, data_dir, files))

    return union_by_name(
        run_concurrently(spark, *(partial(build_cases, recipe) for recipe in RECIPES))
    )


def compare_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    old: str | None = None,
    new: str | None = None,
) -> DataFrame:
    """Diff a fresh build against the published cases and summarize the changes per output.

    IDs and row order are ignored. Null and empty values are treated as equal, and replayable
    histories are compared by their turns. A case counts as changed if its prompt and cipher match
    but another field differs. ``old`` and ``new`` are optional paths to other Parquet case tables
    to compare instead; neither is modified.
    """
    old_cases = _read_stored_cases(spark, old or f"{data_dir}/published_cases.parquet")
    new_cases = (
        _read_stored_cases(spark, new)
        if new
        else _build_current_cases(spark, data_dir, files)
    )
    return compare_cases(old_cases, new_cases, out_dir)
