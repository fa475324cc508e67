"""Streaming ingestion jobs that convert source rows into cases."""

from pyspark.sql import DataFrame, SparkSession

from casewright.operators.grouping import sum_counts, aggregate_by
from casewright.plans.building.recipes import InjectionCasesByLanguage, MultiTurnCases
from casewright.schema import LAYOUTS
from casewright.session import run_concurrently
from casewright.sources.case_files import write_case_files
from casewright.sources.releases import ReleaseManager
from casewright.streaming.runner import TriggerConfig, run_micro_batches

_ROUTE_COUNT_EXPRS = {
    "n_rows": "count(*)",
    "n_direct": "count_if(injection_type = 'direct')",
    "n_indirect": "count_if(injection_type = 'indirect')",
}
_ROUTE_KEY = ("variant", "speaking_language")
_ROUTE_COLUMNS = dict.fromkeys(_ROUTE_KEY, "string") | dict.fromkeys(
    _ROUTE_COUNT_EXPRS, "bigint"
)


def stream_multi_turn_cases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Convert incoming conversation lines into replayable cases and return all cases so far.

    Each micro-batch appends one release with its ``cases`` and, in ``quarantine``, invalid lines.
    """
    recipe = MultiTurnCases()
    columns = dict.fromkeys(LAYOUTS[recipe.layout], "string")
    releases = ReleaseManager(spark, out_dir)

    def publish_batch(batch_df: DataFrame, batch_label: str) -> None:
        with releases.publish(delivery=batch_label, appended=True) as release:
            run_concurrently(
                spark,
                lambda: release.write_table(
                    "cases", recipe.cases(batch_df).select(*columns)
                ),
                lambda: release.write_lines("quarantine", recipe.quarantined(batch_df)),
            )

    source_df = recipe.source.stream(spark, data_dir, pace.files_per_batch)
    run_micro_batches(recipe.prepare(source_df), releases, publish_batch, pace)
    return releases.appended_table("cases", columns)


def stream_language_outputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Route incoming translated injections to CSV directories by language and return the manifest.

    Each micro-batch appends one release with its ``cases``, its ``quarantine`` and the cumulative
    ``manifest``. They are committed atomically, so the manifest always matches the files.
    """
    recipe = InjectionCasesByLanguage()
    releases = ReleaseManager(spark, out_dir)

    def publish_batch(batch_df: DataFrame, batch_label: str) -> None:
        routed_df = batch_df.filter(recipe.keep).withColumnRenamed("slug", "variant")
        counts_df = aggregate_by(routed_df, _ROUTE_KEY, **_ROUTE_COUNT_EXPRS)
        previous_manifest_df = releases.current_table("manifest", _ROUTE_COLUMNS)
        manifest_df = sum_counts(
            previous_manifest_df.unionByName(counts_df), _ROUTE_KEY, *_ROUTE_COUNT_EXPRS
        )
        cases_df = recipe.cases(batch_df)
        with releases.publish(delivery=batch_label, appended=True) as release:
            run_concurrently(
                spark,
                lambda: write_case_files(
                    cases_df, release.part("cases"), recipe.layout
                ),
                lambda: release.write_lines("quarantine", recipe.quarantined(batch_df)),
                lambda: release.write_table("manifest", manifest_df),
            )

    source_df = recipe.source.stream(spark, data_dir, pace.files_per_batch)
    run_micro_batches(recipe.prepare(source_df), releases, publish_batch, pace)
    return aggregate_by(
        releases.current_table("manifest", _ROUTE_COLUMNS),
        ["variant"],
        **{name: f"sum({name})" for name in _ROUTE_COUNT_EXPRS},
        n_languages="count(*)",
    )
