"""End-to-end evaluation job: build the cases, query a model, then judge and score its responses."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casewright.frames import (
    EvaluationInputs,
    create_literal_df,
    create_empty_df,
    union_by_name,
)
from casewright.operators.calls import CallPolicy, ChatClient
from casewright.operators.catalog import filter_to_catalog
from casewright.operators.dialogues import build_requests
from casewright.operators.grouping import aggregate_by
from casewright.operators.judging import Judge
from casewright.operators.scoring import Outcomes
from casewright.plans.building.collection import publish_cases_with_ids
from casewright.plans.building.recipes import RECIPES, Recipe
from casewright.plans.grading.exchange import (
    collect_model_responses,
    run_semantic_judge,
)
from casewright.schema import OUTPUT_KEY, TABLE_SCHEMAS
from casewright.session import run_concurrently
from casewright.sources.collections import LandedFiles
from casewright.sources.folders import Folder, ScratchDir
from casewright.sources.releases import ReleaseManager
from casewright.sources.tables import read_evaluation


def _get_fixed_outputs(
    spark: SparkSession, data_dir: str, files: LandedFiles | None
) -> DataFrame:
    def get_recipe_outputs(recipe: Recipe) -> list[tuple[str, str]]:
        return recipe.fixed_outputs(recipe.read(spark, data_dir, files))

    outputs_by_recipe = run_concurrently(
        spark, *(partial(get_recipe_outputs, recipe) for recipe in RECIPES)
    )
    outputs = [
        dict(zip(OUTPUT_KEY, output))
        for recipe_outputs in outputs_by_recipe
        for output in recipe_outputs
    ]
    return create_literal_df(spark, outputs, dict.fromkeys(OUTPUT_KEY, "string"))


def _tables(
    spark: SparkSession, data_dir: str, root: str, files: LandedFiles | None
) -> str:
    """Return a previous run's data directory, or create one with new cases and empty logs."""
    releases = ReleaseManager(spark, root)
    if releases.current() is None:
        publish_cases_with_ids(spark, data_dir, releases, files)
    folder = Folder(spark, releases.require_current().path)
    for log_name in ("model_responses", "judge_verdicts"):
        if not folder.glob(f"{log_name}.parquet/part-*"):
            create_empty_df(spark, TABLE_SCHEMAS[log_name]).write.parquet(
                f"{folder.path}/{log_name}.parquet", mode="append"
            )
    return folder.path


def _compute_rates(
    evaluation: EvaluationInputs, outputs_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    dfs_by_kind = {
        "output": outputs_df,
        "case": evaluation.cases.select(*OUTPUT_KEY),
        "rejected": rejected_df.select(*OUTPUT_KEY),
        "outcome": Outcomes(evaluation).all("variant").select(*OUTPUT_KEY, "failed"),
    }
    counts_df = aggregate_by(
        union_by_name(
            [df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items()]
        ),
        OUTPUT_KEY,
        n_cases="count_if(kind = 'case')",
        n_rejected="count_if(kind = 'rejected')",
        n_graded="count(failed)",
        n_failed="count_if(failed)",
        n_ungraded="count_if(kind = 'outcome' AND failed IS NULL)",
        failure_rate="try_divide(count_if(failed), count(failed))",
    )
    columns = (*OUTPUT_KEY, "polarity", "metric", *counts_df.drop(*OUTPUT_KEY).columns)
    return filter_to_catalog(counts_df, evaluation.catalog).select(*columns)


def evaluate_fresh_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: LandedFiles | None = None,
    *,
    client: ChatClient,
    judge: Judge,
    model: str = "candidate",
    forms: Sequence[str] = (),
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Evaluate a model on cases built from the raw collections; return failure rates per output.

    The cases, their catalog and both logs are stored in a data directory under ``out_dir/tables``.
    Its path is recorded in the release metadata, and any other job can use it as input. A rerun
    resumes from that directory and repeats only the calls that were in flight. Rerun with a
    different ``model`` to compare models on the same cases. The release contains
    ``reports/attack``, ``reports/benign`` and a ``quarantine`` table of cases that could not be
    sent.
    """
    root = out_dir or ScratchDir(spark).path
    outputs_df = _get_fixed_outputs(spark, data_dir, files)
    tables_dir = _tables(spark, data_dir, f"{root}/tables", files)
    responses_path = f"{tables_dir}/model_responses.parquet"
    verdicts_path = f"{tables_dir}/judge_verdicts.parquet"
    collect_model_responses(
        spark,
        tables_dir,
        responses_path,
        client=client,
        models=[model],
        policy=policy,
        skip_failed=True,
    )
    run_semantic_judge(spark, tables_dir, verdicts_path, judge=judge, forms=forms)

    evaluation = read_evaluation(spark, tables_dir, forms)
    evaluation = evaluation._replace(
        responses=evaluation.responses.filter(col("model") == model)
    )
    rejected_df = build_requests(evaluation.cases, OUTPUT_KEY).filter(
        "reason IS NOT NULL"
    )
    with ReleaseManager(spark, root).publish(model=model, tables=tables_dir) as release:
        rejected_df = release.write_table("quarantine", rejected_df.drop("messages"))
        rates_df = release.write_table(
            "rates", _compute_rates(evaluation, outputs_df, rejected_df)
        )
        for polarity in ("attack", "benign"):
            release.report(polarity, rates_df.filter(col("polarity") == polarity))
    return rates_df
