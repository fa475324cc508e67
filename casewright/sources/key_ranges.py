"""Data skipping: prune files and pages for lookups in a table sorted by an integer key."""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from casewright.operators.joins import narrow
from casewright.schema import quoted

# Maximum number of keys, including duplicates, to push down as a scan filter.
_MAX_PUSHDOWN_KEYS = 2_000
_MAX_PUSHDOWN_INTERVALS = 64


class KeyRange(NamedTuple):
    """The min and max key in the file or directory at ``path``; unbounded if unknown."""

    path: str
    low: float = -math.inf
    high: float = math.inf


def compute_key_ranges(df: DataFrame, key: str, directory: str) -> list[KeyRange]:
    """Return the key range of each file in ``directory`` that has a non-null key.

    The collected result is no larger than Spark's own file listing for the directory.
    """
    by_file = df.filter(col(key).isNotNull()).groupBy("_metadata.file_name")
    file_stats = by_file.agg(F.min(key), F.max(key)).collect()
    return [
        KeyRange(f"{directory}/{name}", low, high)
        for name, low, high in sorted(file_stats)
    ]


def _find_matching_ranges(
    keys_df: DataFrame, ranges: Sequence[KeyRange]
) -> list[KeyRange]:
    """Return the ranges that contain at least one key, without shuffling or collecting the keys."""
    lows, highs = np.array(
        [(key_range.low, key_range.high) for key_range in ranges], np.int64
    ).T

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_match = np.zeros(len(lows), bool)
        for batch in batches:
            values = np.sort(batch[0].to_numpy())
            is_match |= np.searchsorted(values, lows) < np.searchsorted(
                values, highs, "right"
            )
        yield pa.record_batch({"number": np.flatnonzero(is_match)})

    matches = keys_df.mapInArrow(match_partition, "number long").distinct().collect()
    return [ranges[index] for (index,) in matches]


def compute_covering_intervals(
    values: Sequence[int], limit: int
) -> list[tuple[int, int]]:
    """Cover sorted values with at most ``limit`` closed intervals, splitting at the widest gaps."""
    widest_gap_indices = sorted(
        range(1, len(values)), key=lambda i: values[i - 1] - values[i]
    )
    boundaries = sorted({0, *widest_gap_indices[: limit - 1], len(values)})
    return [(values[start], values[end - 1]) for start, end in pairwise(boundaries)]


def _build_pushdown_predicate(key: str, values: Sequence[int]) -> str:
    """Build a SQL predicate for sorted values that lets Parquet skip the pages between them.

    Parquet prunes an IN list only by its min and max values, so range predicates are added.
    """
    if not values:
        return "false"
    intervals = compute_covering_intervals(values, _MAX_PUSHDOWN_INTERVALS)
    range_predicate = " OR ".join(
        f"{key} >= {low}L AND {key} <= {high}L" for low, high in intervals
    )
    return f"{key} IN ({', '.join(f'{value}L' for value in values)}) AND ({range_predicate})"


class KeyLookup:
    """A lookup of the ``key`` values of ``keys_df`` in files with the given key ``ranges``.

    Attributes:
        hits: The ranges that may contain one of the keys.
    """

    def __init__(self, keys_df: DataFrame, key: str, ranges: Sequence[KeyRange]):
        self._keys = keys_df.select(key).dropna()
        self._key = key
        self._listed = None
        self.hits = [key_range for key_range in ranges if key_range.low == -math.inf]
        if not ranges or self._keys.dtypes[0][1] not in ("int", "bigint"):
            self.hits = list(ranges)
            return
        bounded_ranges = [
            key_range for key_range in ranges if key_range.low > -math.inf
        ]
        if (
            len(key_rows := self._keys.take(_MAX_PUSHDOWN_KEYS + 1))
            <= _MAX_PUSHDOWN_KEYS
        ):
            self._listed = sorted({value for (value,) in key_rows})
            padded_keys = [*self._listed, math.inf]
            self.hits += [
                r
                for r in bounded_ranges
                if padded_keys[bisect_left(padded_keys, r.low)] <= r.high
            ]
        elif bounded_ranges:
            self.hits += _find_matching_ranges(self._keys, bounded_ranges)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter out rows with non-matching keys without a shuffle. Some false positives may remain."""
        if self._listed is None:
            return narrow(df, self._keys, self._key)
        return df.filter(_build_pushdown_predicate(quoted(self._key), self._listed))
