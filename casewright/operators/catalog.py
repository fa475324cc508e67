"""The dataset catalog, the only source of a case's polarity and grading regime."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from casewright.functions.words import WORD_QUESTIONS, word_pattern
from casewright.operators.grouping import measure
from casewright.operators.sizing import broadcast_if_small
from casewright.schema import LAYOUTS


def with_forms(catalog: DataFrame, forms: Sequence[str]) -> DataFrame:
    """Have the word rule also grade questions of these forms, with ``{}`` for the quoted word."""
    if not forms:
        return catalog
    return catalog.withColumn(
        "word_pattern", lit(word_pattern([*WORD_QUESTIONS, *forms]))
    )


def catalogued(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the rows whose dataset is listed, with the catalog's columns added."""
    return rows.join(broadcast_if_small(catalog), "dataset")


def with_catalog(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog's columns by dataset, and ``known``; nothing is guessed for the unknown.

    A category cannot stand in for the dataset: benign sets may share theirs with attack sets.
    """
    attached = rows.join(broadcast_if_small(catalog), "dataset", "left")
    return attached.withColumn("known", isnotnull("polarity"))


def uncatalogued(cases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each dataset that the catalog does not list, with ``n_cases``."""
    return measure(cases, ["dataset"], n_cases="count(*)").join(
        catalog, "dataset", "anti"
    )


def in_layout(cases: DataFrame, catalog: DataFrame, layout: str) -> DataFrame:
    """The cases whose files have the given layout; an unknown layout counts as ``core``."""
    effective = when(col("layout").isin(*LAYOUTS), col("layout")).otherwise("core")
    return cases.join(
        broadcast_if_small(catalog.filter(effective == layout)), "dataset", "semi"
    )
