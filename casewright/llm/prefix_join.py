"""A sort-merge range join of keys with the prefixes that enclose them, in built-in functions only.

The keys that start with a prefix form an interval, and two such intervals are nested or apart.
A sweep in key order therefore sees a stack: it pushes a prefix where its interval opens, pops it
where it closes, and every key meets exactly its own prefixes on the stack.

The prefixes on a stack all differ in length, so the stack is kept as a bit set with a slot per
length and label. A push adds a bit and a pop subtracts it, which makes the sweep a running sum.
The key space is cut into ranges that are swept independently.
"""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_get,
    col,
    concat,
    desc_nulls_last,
    explode,
    expr,
    from_json,
    get,
    length,
    lit,
    sequence,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from casewright.operators.sizing import shuffle_width

_SLOTS_PER_WORD = 62
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 4
_MAX_RANGES = 50_000
_MAX_BOUNDARY_BYTES = 200


def _sample_range_boundaries(events: DataFrame) -> list[str]:
    """Sorted keys in hex, from a bounded sample, that cut the events into ranges of like size."""
    n_ranges = min(_RANGES_PER_TASK * shuffle_width(events), _MAX_RANGES)
    sample = events.orderBy(xxhash64("key")).limit(n_ranges * _SAMPLES_PER_RANGE)
    keys = sample.select(F.hex(substring("key", 1, _MAX_BOUNDARY_BYTES))).collect()
    return sorted({key for (key,) in keys})[::_SAMPLES_PER_RANGE] or [""]


def _find_range_index(key: str, boundaries: list[str]) -> Column:
    """The number of boundaries at or below a key, by binary search."""
    listed = split(lit(",".join(boundaries)), ",")
    steps = lit([1 << power for power in reversed(range(len(boundaries).bit_length()))])

    def advance(passed: Column, step: Column) -> Column:
        is_below = get(listed, passed + step - 1) <= F.hex(key)
        return when(is_below, passed + step).otherwise(passed)

    return aggregate(steps, lit(0), advance)


def join_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add to each point its ``stack``: the ``length`` and ``label`` of each prefix of its key.

    Both tables have a binary ``key`` that is not null and lacks the byte 0xFF, as UTF-8 does.
    Prefixes are distinct and have a string ``label`` from a small set. Stacks are ordered by
    length. Both tables are read twice, so they should be stored.
    """
    # However many prefixes there are, their distinct lengths are bounded by the longest one.
    slot = struct(length("key").alias("length"), "label")
    slots = [
        row[0].asDict() for row in sorted(prefixes.select(slot).distinct().collect())
    ]
    listed = from_json(
        lit(json.dumps(slots)), "array<struct<length: int, label: string>>"
    )
    boundaries = _sample_range_boundaries(
        points.select("key").union(prefixes.select("key"))
    )

    # An interval is repeated in each range that it overlaps, so no sweep depends on another.
    intervals = prefixes.select(
        col("key").alias("opens"),
        concat("key", lit(b"\xff")).alias("closes"),
        (array_position(listed, slot) - 1).cast("int").alias("slot"),
    )
    overlapped = sequence(
        _find_range_index("opens", boundaries), _find_range_index("closes", boundaries)
    )
    changes = intervals.withColumn("range", explode(overlapped)).selectExpr(
        "range", "slot", "stack(2, opens, 1L, closes, -1L) AS (key, change)"
    )
    visits = points.withColumn("range", _find_range_index("key", boundaries))
    events = visits.unionByName(changes, allowMissingColumns=True)

    sweep = Window.partitionBy("range").orderBy("key", desc_nulls_last("change"))
    sweep = sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bit = expr(f"shiftleft(change, slot % {_SLOTS_PER_WORD})")
    words = [
        F.sum(when(expr(f"slot DIV {_SLOTS_PER_WORD}") == word, bit).otherwise(0)).over(
            sweep
        )
        for word in range(len(slots) // _SLOTS_PER_WORD + 1)
    ]
    swept = events.withColumn("bits", array(*words)).filter("change IS NULL")

    def is_open(_: Column, number: Column) -> Column:
        word = get("bits", (number / _SLOTS_PER_WORD).cast("int"))
        return bit_get(word, number % _SLOTS_PER_WORD) == 1

    return swept.select(*points.columns, F.filter(listed, is_open).alias("stack"))
