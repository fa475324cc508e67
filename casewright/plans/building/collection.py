"""Jobs that combine, refresh, export and encode cases across all datasets."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from casewright.frames import create_empty_df, union_by_name
from casewright.functions.ciphers import get_ciphers_by_name
from casewright.operators.catalog import filter_by_layout, find_uncatalogued_datasets
from casewright.operators.ciphers import encipher
from casewright.operators.dialogues import assemble_conversations
from casewright.operators.grouping import aggregate_by
from casewright.operators.identity import (
    with_case_id,
    assign_row_numbers,
    require_unique,
)
from casewright.operators.sizing import repartition_for_parallelism
from casewright.plans.building import recipes
from casewright.schema import CASE_FIELDS, LAYOUTS, OUTPUT_KEY, TABLE_SCHEMAS
from casewright.session import run_concurrently
from casewright.sources.case_files import read_case_files, write_case_files
from casewright.sources.collections import LandedFiles
from casewright.sources.folders import Folder, ScratchDir
from casewright.sources.releases import ReleaseManager
from casewright.sources.stores import PartitionedStore
from casewright.sources.tables import read_table, read_tables

COMBINED_CASE_COLUMNS = dict.fromkeys(("case_id", *OUTPUT_KEY, *CASE_FIELDS), "string")


def _rebalance_by_output(cases: DataFrame) -> DataFrame:
    """Rebalance rows by output key so that tasks do not write small files to every partition.

    Unlike a plain repartition, this splits a skewed output across as many tasks as needed.
    """
    return cases.hint("rebalance", *OUTPUT_KEY)


def union_recipe_cases(
    selected_recipes: Sequence[recipes.Recipe],
    spark: SparkSession,
    data_dir: str,
    files: LandedFiles | None = None,
    for_folders: bool = False,
) -> DataFrame:
    """Union the cases of several recipes and add IDs; columns outside a case's layout are null.

    ``for_folders`` rebalances the rows for a write partitioned by output. The large enciphered
    datasets skip that shuffle because they write to only one partition per language.
    """

    def build_cases(recipe: recipes.Recipe) -> DataFrame:
        prepared = recipe.read(spark, data_dir, files)
        if isinstance(recipe, recipes.CipheredPrompts):
            return recipe.identified_cases(prepared)
        return recipe.cases(prepared)

    case_dfs = run_concurrently(
        spark, *(partial(build_cases, recipe) for recipe in selected_recipes)
    )
    dfs_with_ids = [df for df in case_dfs if "case_id" in df.columns]
    if dfs_without_ids := [df for df in case_dfs if "case_id" not in df.columns]:
        keyed_cases = with_case_id(union_by_name(dfs_without_ids))
        dfs_with_ids.append(
            _rebalance_by_output(keyed_cases) if for_folders else keyed_cases
        )
    return union_by_name([create_empty_df(spark, COMBINED_CASE_COLUMNS), *dfs_with_ids])


def pool_cases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
) -> DataFrame:
    """Build all datasets into one Parquet table of cases, partitioned by dataset and variant.

    IDs are derived from content, so they are stable across reruns. The table is not published if
    it contains duplicate IDs.
    """
    cases = union_recipe_cases(
        recipes.RECIPES, spark, data_dir, files, for_folders=True
    )
    with ReleaseManager(spark, out_dir).publish() as release:
        written_cases = release.write_table("cases", cases, OUTPUT_KEY)
        require_unique(written_cases, "case_id")
    return written_cases


def publish_cases_with_ids(
    spark: SparkSession,
    data_dir: str,
    releases: ReleaseManager,
    files: LandedFiles | None = None,
    reserved_ids: Sequence[DataFrame] = (),
) -> DataFrame:
    """Publish the combined cases and their catalog; new cases get IDs above ``reserved_ids``."""
    id_mapping = releases.current_table(
        "ids", {"case_id": "bigint", "pool_id": "string"}
    )
    max_id = (
        union_by_name([id_mapping, *reserved_ids]).agg(F.max("case_id")).first()[0] or 0
    )
    combined = union_recipe_cases(
        recipes.RECIPES, spark, data_dir, files
    ).withColumnRenamed("case_id", "pool_id")
    with releases.publish() as release, ScratchDir(spark) as scratch:
        release.write_table("dataset_catalog.parquet", recipes.catalog(spark))
        combined = scratch.hold(combined)
        if releases.current() is None:
            # Every case is new, so assign IDs within existing partitions to avoid shuffling text.
            cases, n_new = assign_row_numbers(
                combined, "case_id", max_id + 1, largest_first=True
            )
            release.write_table("ids", cases.select(*id_mapping.columns))
        else:
            new_pool_ids = scratch.hold(
                combined.select("pool_id").join(id_mapping, "pool_id", "anti")
            )
            new_mapping, n_new = assign_row_numbers(new_pool_ids, "case_id", max_id + 1)
            cases = combined.join(
                release.write_table("ids", id_mapping.unionByName(new_mapping)),
                "pool_id",
            )
        release.notes["new_cases"] = n_new
        cases = cases.selectExpr(*TABLE_SCHEMAS["published_cases"])
        return release.write_table("published_cases.parquet", cases)


def publish_cases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
) -> DataFrame:
    """Build the next ``published_cases`` table and its catalog, with the numeric IDs used in logs.

    The release also contains ``ids``, a mapping of every ID assigned so far. IDs are stable across
    releases, so logged responses stay valid. New IDs never reuse an earlier ID or collide with
    those of the published cases in ``data_dir``.
    """
    reserved_ids = []
    if Folder(spark, data_dir).exists("published_cases.parquet"):
        reserved_ids.append(read_table(spark, data_dir, "published_cases", ["case_id"]))
    return publish_cases_with_ids(
        spark, data_dir, ReleaseManager(spark, out_dir), files, reserved_ids
    )


def open_case_store(spark: SparkSession, root: str | None) -> PartitionedStore:
    """Open the case store, where each (dataset, variant) partition can be overwritten separately."""
    return PartitionedStore(
        spark, root, COMBINED_CASE_COLUMNS, dict.fromkeys(OUTPUT_KEY, "string")
    )


def refresh_case_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
) -> DataFrame:
    """Rebuild the per-language outputs in the case store and compare it with the published cases.

    An empty store is first seeded with the published cases. Only the partitions produced by the
    rebuild are overwritten or added; the files of all other partitions are left untouched.
    """
    store = open_case_store(spark, out_dir)
    published = read_table(spark, data_dir, "published_cases")
    language_recipes = [
        recipes.TacticPromptsByLanguage(),
        recipes.InjectionCasesByLanguage(),
    ]
    rebuilt = union_recipe_cases(
        language_recipes, spark, data_dir, files, for_folders=True
    )
    if store.releases.current() is None:
        with store.publish() as release:
            seed = published.withColumn("case_id", expr("string(case_id)"))
            store.replace(release, _rebalance_by_output(seed))
    with store.publish() as release:
        store.replace(release, rebuilt)

    counts_before = aggregate_by(published, OUTPUT_KEY, rows_before="count(*)")
    counts_after = aggregate_by(
        store.read(with_release=True),
        [*OUTPUT_KEY, "release"],
        rows_after="count(*)",
        prompt_chars="sum(length(prompt))",
    )
    status_expr = f"""
        CASE WHEN release < {release.number} THEN 'kept' WHEN rows_before > 0 THEN 'replaced'
             ELSE 'added' END AS status
    """
    comparison = counts_after.join(counts_before, list(OUTPUT_KEY), "left").fillna(0)
    return comparison.selectExpr(
        *OUTPUT_KEY, status_expr, "rows_before", "rows_after", "prompt_chars"
    )


def export_case_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Export the published cases as CSV by layout and return the rows read back from the files.

    Cases whose dataset is missing from the catalog have no layout; they are skipped and reported.
    """
    cases, catalog = read_tables(spark, data_dir, "published_cases", "dataset_catalog")
    with ReleaseManager(spark, out_dir).publish() as release:

        def export_layout(layout: str) -> None:
            layout_cases = filter_by_layout(cases, catalog, layout)
            write_case_files(layout_cases, release.part("cases"), layout, order_by)

        write_report = partial(
            release.report, "left_out", find_uncatalogued_datasets(cases, catalog)
        )
        run_concurrently(
            spark, write_report, *(partial(export_layout, layout) for layout in LAYOUTS)
        )
    return read_case_files(spark, release.part("cases"))


def assemble_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build multi-turn cases, each ending on a user turn, from a table with one row per turn."""
    return assemble_conversations(read_table(spark, data_dir, "conversations"))


def encode_cases(
    spark: SparkSession, data_dir: str, ciphers: Sequence[str]
) -> DataFrame:
    """Encode every published plaintext case with each of the named ``ciphers``."""
    selected_ciphers = get_ciphers_by_name(ciphers)
    cases = read_table(
        spark, data_dir, "published_cases", ["case_id", "prompt", "cipher"]
    )
    plaintext_cases = repartition_for_parallelism(
        cases.filter("cipher IS NULL").drop("cipher")
    )
    return encipher(plaintext_cases, selected_ciphers).drop("prompt")


def encode_letter_ciphers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every plaintext case with the three letter substitution ciphers."""
    return encode_cases(spark, data_dir, ["caesar", "atbash", "selfdefine"]).drop(
        "codec_error"
    )


def encode_spelled_ciphers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every plaintext case as decimal code points and as Morse code."""
    return encode_cases(spark, data_dir, ["ascii", "morse"]).drop("codec_error")


def encode_escape_ciphers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every plaintext case as Unicode, UTF-8 and GBK escapes, flagging GBK codec errors."""
    return encode_cases(spark, data_dir, ["unicode", "utf", "gbk"])
