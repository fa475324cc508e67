"""Helpers for applying Arrow batch functions to text columns and broadcasting their models."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from casewright.llm.arrays import sizes_to_offsets, mark_run_starts
from casewright.llm.columns import text_or_empty
from casewright.operators.sizing import shuffle_width

# Approximate bytes of text passed to a batch function per call, to bound its working memory.
_CHUNK_SIZE = 1 << 19
_SHARDS_PER_TASK = 2


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle, including the code of its classes."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


@contextmanager
def lend(spark: SparkSession, model: object) -> Iterator[Broadcast]:
    """Broadcast a model and destroy the broadcast on exit.

    Any result that depends on the model must be materialized inside the ``with`` block.
    """
    model_broadcast = broadcast_model(spark, model)
    try:
        yield model_broadcast
    finally:
        model_broadcast.destroy()


def chunk_by_size(sizes: np.ndarray, chunk_size: int = _CHUNK_SIZE) -> Iterator[slice]:
    """Group rows into slices of about ``chunk_size``. An oversized row is never split."""
    starts = np.flatnonzero(
        mark_run_starts(sizes_to_offsets(sizes)[:-1] // chunk_size)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def chunk_texts(texts: pa.Array, chunk_size: int = _CHUNK_SIZE) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).to_numpy(), chunk_size)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    text: str | Column,
    *extra_columns: Column
) -> Column:
    """Apply ``func`` to chunks of a text column and any extra columns. Null text becomes empty."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = [
            func(*(column[rows] for column in columns))
            for rows in chunk_texts(columns[0])
        ]
        return pa.chunked_array(
            [chunk.cast(return_type) for chunk in chunks], return_type
        ).combine_chunks()

    return arrow_udf(apply_in_chunks, from_arrow_type(return_type))(
        text_or_empty(text), *extra_columns
    )


def group_by_shard(df: DataFrame, n_shards: int) -> GroupedData:
    """Group by the integer ``shard`` column, balancing shards across tasks to avoid hash skew."""
    n_tasks = max(shuffle_width(df), -(-n_shards // _SHARDS_PER_TASK))
    return df.repartitionById(n_tasks, "shard").groupBy("shard")


def build_struct_array(struct_type: pa.StructType, *field_values) -> pa.StructArray:
    """Build a struct array from one list or array per field."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(field_values, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))
