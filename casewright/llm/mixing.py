"""Mix sources to target weights by capped water-filling.

A budget is shared among the sources by weight. A source that would be repeated too often is
clamped at its maximum, and the excess goes to the others by weight, until every target is
feasible. Each source is then taken whole as often as fits, and a seeded sample of its documents
makes up the fraction that is left.

The documents themselves are never sorted or grouped. Histograms of their random draws narrow down
where each source's sample ends, which leaves one small row per source to look up.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from casewright.llm.columns import temp_column_name
from casewright.operators.grouping import aggregate_by
from casewright.operators.identity import assign_row_numbers
from casewright.operators.joins import join_dimension
from casewright.sources.folders import ScratchDir, materialize

_DRAW_BITS = 62
_POSITION_BITS = 44
# A range of draws is cut into at most this many bins, each with at least about that many rows.
_MAX_BINS = 1024
_ROWS_PER_BIN = 256
_NEEDS_NARROWING = f"missing > 0 AND n_rows >= {2 * _ROWS_PER_BIN} AND low < high"


def _build_source_key(source_column: str) -> Column:
    """A key that is never null, and under which a null source differs from an empty one."""
    return coalesce(concat(lit("="), col(source_column).cast("string")), lit(""))


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Deal the weights of ``cycle`` to the sources in turn, in code point order with null last."""
    names = docs.select(source_column).distinct().orderBy(asc_nulls_last(source_column))
    place = temp_column_name()
    numbered, _ = assign_row_numbers(materialize(names), place, 0)
    weight = get(lit(list(map(float, cycle))), (col(place) % len(cycle)).cast("int"))
    return numbered.select(source_column, weight.alias("weight"))


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` to a stored table of ``source_size`` and ``weight``.

    Every pass clamps the sources that the current level overfills and raises the level for the
    others. The targets add up to ``budget``, unless even the maxima of all sources do not.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, n_clamped = 0.0, -1
    while True:
        overfull = weight * level > cap
        n_overfull, clamped_size, free_weight = sources.agg(
            count_if(overfull),
            F.sum(when(overfull, cap)),
            F.sum(when(~overfull, weight)),
        ).first()
        if n_overfull <= n_clamped or not free_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = (budget - (clamped_size or 0)) / free_weight
        n_clamped = n_overfull


def _filter_undecided_draws(draws: DataFrame, ranges: DataFrame) -> DataFrame:
    return join_dimension(draws, ranges, "key", salt_by=["draw"]).filter(
        "draw BETWEEN low AND high"
    )


def _narrow_ranges(draws: DataFrame, ranges: DataFrame) -> DataFrame:
    """Cut each range of draws into bins, take those that fit, and keep the next as the range."""
    n_bins = f"least({_MAX_BINS}, n_rows div {_ROWS_PER_BIN})"
    unchanged = ["key", "source_size", "target", "epochs"]
    bins = aggregate_by(
        _filter_undecided_draws(draws, ranges),
        [
            *unchanged,
            "missing",
            expr(f"(draw - low) div ((high - low) div {n_bins} + 1)"),
        ],
        bin="struct(min(draw) AS low, max(draw) AS high, count(*) AS n_rows, sum(size) AS size)",
    )
    reached = expr("sum(size) OVER (PARTITION BY key ORDER BY low)")
    return (
        bins.select(*unchanged, "missing", "bin.*")
        .withColumn("missing", col("missing") - reached + col("size"))
        .filter("missing >= 0 AND missing < size")
        .select(*ranges.columns)
    )


def _select_remaining_draws(draws: DataFrame, ranges: DataFrame) -> DataFrame:
    """The draws of each short range that are ``picked`` to make up what is still missing.

    In the order of their draws, all rows that still fit are taken. The smallest of the others
    follows if overshooting by it misses the target by less.
    """
    units = aggregate_by(
        _filter_undecided_draws(draws, ranges.filter("missing > 0")),
        ["key", "missing", "draw"],
        size="sum(size)",
    )
    greedy = """
        aggregate(units, struct(missing AS gap, CAST(array() AS array<bigint>) AS picked),
            (so_far, unit) -> if(unit.size > so_far.gap, so_far, struct(
                so_far.gap - unit.size AS gap, array_append(so_far.picked, unit.draw) AS picked)))
    """
    spare = """
        array_min(transform(
            filter(units, unit -> NOT array_contains(fit.picked, unit.draw)),
            unit -> struct(unit.size AS size, unit.draw AS draw)))
    """
    picked = (
        "if(spare.size < 2 * fit.gap, array_append(fit.picked, spare.draw), fit.picked)"
    )
    return (
        aggregate_by(
            units,
            ["key", "missing"],
            units="sort_array(collect_list(struct(draw, size)))",
        )
        .withColumn("fit", expr(greedy))
        .withColumn("spare", expr(spare))
        .selectExpr("key", f"{picked} AS picked")
    )


def _sample_fractions(
    draws: DataFrame, targets: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Per source, its whole ``epochs``. Draws below ``low`` or ``picked`` are taken once more."""
    epochs = expr("floor(target / greatest(source_size, 1))")
    missing = expr(
        "least(bigint(round(target)) - epochs * source_size, source_size - 1)"
    )
    ranges = (
        targets.drop("weight")
        .withColumn("epochs", epochs)
        .withColumn("missing", missing)
    )
    ranges = scratch.hold(ranges)
    while not (wide := ranges.filter(_NEEDS_NARROWING)).isEmpty():
        settled = ranges.filter(f"NOT ({_NEEDS_NARROWING})")
        ranges = scratch.hold(settled.unionByName(_narrow_ranges(draws, wide)))
    return ranges.join(_select_remaining_draws(draws, ranges), "key", "left")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    id_column: str = "doc_id",
    size_column: str = "size",
    source_column: str = "source",
) -> DataFrame:
    """Decide how often a mix takes each document.

    Every row is kept and gets ``source_size``, ``target`` (its source's), ``repeats`` and ``taken``
    (its size times its repeats), replacing columns of those names. Documents are taken whole, at
    most ``ceil(max_epochs)`` times, and a source misses its target by at most half of one of them.
    The result depends on the rows and the seed, not on their order or partitions.

    A null or negative size counts as 0, and such a row is never taken. Null is a source like any
    other. Rows of one source with the same id and size, nulls included, are drawn as one document.

    Args:
        weights: ``source_column`` and ``weight``. A source that it lacks, or whose weight is null
            or negative, weighs 0. The weights of a source that it lists twice add up.
        budget_share: The size of the mix, as a multiple of the size of all documents.
        max_epochs: No target exceeds this multiple of its source's size.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    key = _build_source_key(source_column)
    size = greatest(col(size_column).cast("long"), lit(0))
    draw = shiftrightunsigned(xxhash64(lit(seed), id_column, size), 64 - _DRAW_BITS)
    shares = aggregate_by(
        weights, [key.alias("key")], weight="sum(greatest(double(weight), 0))"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        draws = scratch.hold(docs.select(key, size, draw).toDF("key", "size", "draw"))
        sources = aggregate_by(
            draws,
            ["key"],
            source_size="sum(size)",
            n_rows="count(*)",
            low="min(draw)",
            high="max(draw)",
        )
        sources = scratch.hold(
            sources.join(shares, "key", "left").fillna(0.0, "weight")
        )
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        targets = water_fill(sources, budget, max_epochs)
        plans = materialize(
            _sample_fractions(draws.filter("size > 0"), targets, scratch)
        )

    key_name = temp_column_name()
    plan_name = temp_column_name()
    plans = plans.select("key", struct("*")).toDF(key_name, plan_name)
    plan = col(plan_name)
    is_picked = (draw <= plan["high"]) & array_contains(plan["picked"], draw)
    once_more = when((draw < plan["low"]) | is_picked, 1).otherwise(0)
    repeats = when(size > 0, plan["epochs"] + once_more).otherwise(0)
    results = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "repeats": repeats,
        "taken": repeats * size,
    }
    planned = join_dimension(docs.withColumn(key_name, key), plans, key_name)
    return planned.withColumns(results).drop(key_name, plan_name)


def repeat_rows(planned: DataFrame) -> DataFrame:
    """The mix itself: each row of :func:`plan_mix` once per repeat, with its ``epoch`` from 1."""
    epochs = explode(sequence(lit(1), "repeats"))
    return planned.filter("repeats > 0").withColumn("epoch", epochs)


def interleave(
    planned: DataFrame, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """As :func:`repeat_rows`, with a seeded ``position`` from 0 up to 1 at which to train on a row.

    Each source's epochs follow one another over that whole span, each in an order of its own. Any
    stretch of positions thus holds the sources near their target shares, and no document recurs
    before its source's epoch is over. Nothing is shuffled: ``floor(position * n)`` numbers ``n``
    shards. Rows with the same id, null included, share their place in an epoch. Columns named
    ``epoch`` and ``position`` are replaced.
    """
    done = col("epoch") - 1
    n_epochs = col("target") / col("source_size")
    draw = xxhash64(lit(seed), "epoch", id_column)
    place = shiftrightunsigned(draw, 64 - _POSITION_BITS) / (1 << _POSITION_BITS)
    position = (done + place * least(n_epochs - done, lit(1.0))) / n_epochs
    return repeat_rows(planned).withColumn("position", position)
