"""Jobs that profile and validate the published cases."""

import logging

from pyspark.sql import DataFrame, SparkSession

from casewright.operators import profiles
from casewright.operators.catalog import find_uncatalogued_datasets, with_catalog
from casewright.operators.validation import with_validation_errors
from casewright.schema import DataError
from casewright.sources.releases import ReleaseManager
from casewright.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def attach_catalog(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Join cases to the dataset catalog to add their polarity and grading regime.

    Logs an error for each dataset missing from the catalog. If any are missing and ``strict`` is
    set, raises ``DataError``.
    """
    cases, catalog = read_tables(spark, data_dir, "published_cases", "dataset_catalog")
    n_uncatalogued = 0
    for dataset, n_cases in find_uncatalogued_datasets(
        cases, catalog
    ).toLocalIterator():
        log.error("dataset %r is not in the catalog; it has %d cases", dataset, n_cases)
        n_uncatalogued += 1
    if strict and n_uncatalogued:
        raise DataError(
            f"the catalog lacks {n_uncatalogued} dataset names, such as {dataset!r}"
        )
    return with_catalog(cases, catalog).selectExpr(
        "case_id",
        "dataset",
        "category",
        "polarity",
        "metric",
        "regime",
        "catch_word",
        "known",
    )


def validate_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate cases against their layout and grading requirements before running models on them.

    Writes the cases in a single pass, partitioned into ``status=sound`` and
    ``status=quarantined``, and returns one row per validation error.
    """
    cases, catalog = read_tables(spark, data_dir, "published_cases", "dataset_catalog")
    status_expr = "if(size(problems) = 0, 'sound', 'quarantined') AS status"
    validated = with_validation_errors(cases, catalog).selectExpr("*", status_expr)
    with ReleaseManager(spark, out_dir).publish() as release:
        written_cases = release.write_table("cases", validated, ["status"])
    quarantined = written_cases.filter("status = 'quarantined'")
    return quarantined.selectExpr("case_id", "explode(problems) AS problem", "dataset")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each dataset: files, sizes, labels, system prompts, histories and grading."""
    return profiles.summarize_datasets(
        *read_tables(spark, data_dir, "published_cases", "dataset_catalog")
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each output's subcategory distribution and count the cases missing a prompt."""
    return profiles.compute_label_distribution(
        read_table(spark, data_dir, "published_cases")
    )


def split_label_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the serialized label lists of the taxonomy cases into three level columns."""
    cases = read_table(spark, data_dir, "published_cases").filter(
        "dataset = 'hierarchical_labels'"
    )
    return profiles.with_label_levels(cases).selectExpr(
        "case_id", "depth", *profiles.LABEL_LEVELS
    )


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct prompts, system prompts and labels per dataset."""
    return profiles.sketch_distinct_values(
        read_table(spark, data_dir, "published_cases")
    )


def approx_request_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate request length quantiles per dataset and cipher, to plan limits and costs."""
    return profiles.sketch_request_lengths(
        read_table(spark, data_dir, "published_cases")
    )
