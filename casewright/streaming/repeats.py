"""Deduplication of redelivered records in a stream."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_within_batches(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per numeric ``key_col`` within each Arrow batch. Only the keys leave the JVM."""

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        mask = np.zeros(len(keys), bool)
        mask[np.unique(keys.to_numpy(), return_index=True)[1]] = True
        return pa.array(mask)

    return df.filter(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(key_col)
    )


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Emit each record once, no matter how late a duplicate arrives.

    Unlike batch deduplication, Spark's streaming deduplication has no map-side step. Deduplicating
    each Arrow batch first prevents a heavily duplicated key from skewing one state partition.
    """
    return deduplicate_within_batches(stream_df, key_col).dropDuplicates([key_col])
