"""DataFrame container types and constructors shared by all layers."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from casewright.schema import to_ddl, quoted


class EvaluationInputs(NamedTuple):
    """The input DataFrames required for scoring."""

    cases: DataFrame
    catalog: DataFrame
    responses: DataFrame
    verdicts: DataFrame


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def literal_struct_array(rows: Sequence[Mapping], schema: Mapping[str, str]) -> Column:
    """Build an array of structs of any length from one JSON literal. Missing fields are null."""
    return from_json(lit(json.dumps(rows)), f"array<struct<{to_ddl(schema)}>>")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small literal DataFrame without using a Python worker. Missing fields are null."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_struct_array(rows, schema))
    )
