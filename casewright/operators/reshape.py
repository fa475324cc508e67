"""Transforms that reshape source tables to the common schema of one row per case."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, map_from_arrays

from casewright.functions.expressions import ColumnOrName
from casewright.functions.text import empty_to_null
from casewright.schema import quoted


def normalize(
    df: DataFrame,
    passthrough_cols: Sequence[str] = (),
    *,
    dataset: ColumnOrName,
    variant: ColumnOrName,
    **fields: ColumnOrName,
) -> DataFrame:
    """Project source rows to the case schema, keeping ``passthrough_cols`` unchanged.

    Empty fields become null, because CSV cannot distinguish the two.
    """
    columns = [
        dataset,
        variant,
        *map(empty_to_null, fields.values()),
        *passthrough_cols,
    ]
    return df.select(*columns).toDF("dataset", "variant", *fields, *passthrough_cols)


def unpivot_variants(df: DataFrame, variant_names: Mapping[str, str]) -> DataFrame:
    """Unpivot every column into ``prompt`` rows in a single scan, keeping null values.

    ``variant`` is the column's entry in ``variant_names``, defaulting to the column name.
    """
    renamed_df = df.toDF(*(variant_names.get(column, column) for column in df.columns))
    return renamed_df.unpivot(
        [], list(map(quoted, renamed_df.columns)), "variant", "prompt"
    )


def expand_system_prompts(
    df: DataFrame, system_prompts: Mapping[str, str]
) -> DataFrame:
    """Explode each row into one per ``variant`` and fixed ``system_prompt``, in a single scan."""
    prompt_map = map_from_arrays(
        lit(list(system_prompts)), lit(list(system_prompts.values()))
    )
    return df.select("*", explode(prompt_map).alias("variant", "system_prompt"))


def flatten_corpus(
    corpus: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Flatten ``lang`` and a map of ``topics`` to prompt lists into ``lang, topic, prompt`` rows.

    The ``passthrough_cols`` are repeated for every prompt.
    """
    by_topic = corpus.selectExpr(
        "lang", "explode(topics) AS (topic, prompts)", *passthrough_cols
    )
    return by_topic.selectExpr(
        "lang", "topic", "explode(prompts) AS prompt", *passthrough_cols
    )
