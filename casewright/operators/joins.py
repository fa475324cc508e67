"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from casewright.operators.sizing import fits_broadcast, shuffle_width

_SAMPLED_SHARE = 0.002
_ROWS_PER_SALT = 10_000
_BLOOM_FILTER_WORDS = 1 << 20
_MEMBERS_PER_PAGE = 1_000


def estimate_hot_keys(df: DataFrame, key: str) -> dict:
    """Estimate hot keys from a sample, mapping each to its number of salt values.

    A key is salted if it alone would fill half a task, so there are at most twice as many hot keys
    as tasks. The estimate affects only a join's load balance, never its result.
    """
    counts = df.select(key).sample(_SAMPLED_SHARE, seed=0).groupBy(key).count()
    n_partitions = shuffle_width(df)
    total = counts.agg(F.sum("count")).scalar()
    n_salts = floor(col("count") / (_SAMPLED_SHARE * _ROWS_PER_SALT))
    is_hot = (
        col(key).isNotNull()
        & (n_salts > 1)
        & (col("count") * 2 * n_partitions >= total)
    )
    return dict(
        counts.filter(is_hot)
        .select(key, least(n_salts, lit(4 * n_partitions)))
        .collect()
    )


def count_hot_keys(df: DataFrame, key: str) -> dict:
    """Like :func:`estimate_hot_keys`, but with exact counts, for keys that are cheap to group."""
    counts = df.groupBy(key).count()
    n_partitions = shuffle_width(df)
    n_salts = floor(
        col("count") * 8 * n_partitions / counts.agg(F.sum("count")).scalar()
    )
    is_hot = col(key).isNotNull() & (col("count") > 1) & (n_salts >= 4)
    return dict(counts.filter(is_hot).select(key, n_salts).collect())


def flag_possible_matches(
    fact_df: DataFrame, keys_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true for all rows whose key is in ``keys_df`` and false for most others.

    The keys are aggregated into a Bloom filter of at most about a million words and broadcast, so
    ``fact_df`` is not shuffled. Beyond roughly ten million keys, only the false positive rate grows.
    """
    hash_sql = f"xxhash64({key})"
    slot = expr(f"shiftright({hash_sql}, 12) & {_BLOOM_FILTER_WORDS - 1}").alias(
        "_slot"
    )
    mask_sql = f"(shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63)))"
    bloom_filter = keys_df.groupBy(slot).agg(expr(f"bit_or({mask_sql}) AS _word"))
    probed_df = fact_df.select("*", slot).join(broadcast(bloom_filter), "_slot", "left")
    return probed_df.withColumn(
        flag_col, expr(f"(_word & {mask_sql}) <=> {mask_sql}")
    ).drop("_slot", "_word")


def narrow(fact_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``fact_df`` to the keys in the materialized ``keys_df``, without shuffling it.

    Uses a broadcast semi join if the keys fit, and otherwise a Bloom filter, which may keep some
    unmatched rows.
    """
    keys_df = keys_df.select(key)
    if fits_broadcast(keys_df):
        return fact_df.join(broadcast(keys_df), key, "semi")
    return (
        flag_possible_matches(fact_df, keys_df, key, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    salt_by: Sequence[str] = (),
    history: DataFrame | None = None,
    hot: dict | None = None,
) -> DataFrame:
    """Run a many-to-one shuffle join of ``fact_df`` to ``dim_df``, salting hot keys.

    Only the dimension rows of hot keys are replicated. The salt includes the input partition ID,
    so it splits even identical rows and is deterministic across task retries.

    Args:
        how: ``inner``, ``left``, ``semi`` or ``anti``.
        salt_by: Columns that distinguish rows with the same key, for a finer split.
        history: Rows to sample for hot keys instead of ``fact_df``, as a stream cannot be sampled.
        hot: Precomputed hot keys, each mapped to its number of salt values.
    """
    history = fact_df if history is None else history
    if hot is None and not history.isStreaming:
        hot = estimate_hot_keys(history, key)
    if not hot:
        return fact_df.join(dim_df, key, how)
    n_salts_by_key = create_map(*map(lit, chain.from_iterable(hot.items())))
    n_salts = when(col(key).isin(*hot), n_salts_by_key[col(key)]).otherwise(1)
    salted_df = fact_df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *salt_by), n_salts)
    )
    replicated_df = dim_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, key: str, how: str = "inner", **salt_options
) -> DataFrame:
    """Use a broadcast join if ``dim_df`` is small enough, otherwise a :func:`salted_join`."""
    if fits_broadcast(dim_df):
        return fact_df.join(broadcast(dim_df), key, how)
    return salted_join(fact_df, dim_df, key, how, **salt_options)


def join_cases(
    responses: DataFrame,
    cases: DataFrame,
    how: str = "inner",
    history: DataFrame | None = None,
) -> DataFrame:
    """Join responses to their cases, handling skew from cases that are replayed as probes."""
    return join_dimension(
        responses, cases, "case_id", how, salt_by=["response_id"], history=history
    )


def cross_join_distinct(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with the distinct values of the single-column ``values_df``.

    Intended for results that by definition have a row per model or per day. A short list is
    exploded from an array literal with no join; a long one is hashed into pages that are joined
    on page number.
    """
    (field,) = values_df.schema
    values_df = values_df.distinct()
    values = [value for (value,) in values_df.take(_MEMBERS_PER_PAGE + 1)]
    if len(values) <= _MEMBERS_PER_PAGE:
        array_literal = lit(values).cast(f"array<{field.dataType.simpleString()}>")
        return df.withColumn(field.name, explode(array_literal))
    n_pages = values_df.count() // _MEMBERS_PER_PAGE + 1
    page_number = pmod(F.hash(field.name), lit(n_pages)).alias("_page")
    pages_df = values_df.groupBy(page_number).agg(
        collect_list(field.name).alias(field.name)
    )
    replicated_df = df.withColumn("_page", expr(f"explode(sequence(0, {n_pages - 1}))"))
    return (
        join_dimension(replicated_df, pages_df, "_page")
        .withColumn(field.name, explode(field.name))
        .drop("_page")
    )
