"""Table size estimates and the broadcast and partitioning decisions that depend on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, explode, spark_partition_id

from casewright.schema import quoted

_SMALL_TABLE_BYTES = 1 << 20
_MIN_REPARTITION_BYTES = 128 << 10
_UNKNOWN_SIZE_BYTES = 1 << 62
# Spark applies its broadcast threshold to compressed files; rows expand by about this factor.
_MEMORY_PER_FILE_BYTE = 12
# Files this many times over the threshold are not worth measuring, even for a narrow projection.
_MAX_MEASURE_RATIO = 1_000
_MAX_SKEW_RATIO = 1.1


def _scala_seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the size of the source files of ``df``, or a very large value if unknown.

    Does not trigger a Spark job. Files that the plan scans more than once are counted once.
    """
    source_sizes = set()
    for index, leaf in enumerate(
        _scala_seq_to_list(df._jdf.queryExecution().analyzed().collectLeaves())
    ):
        source_key = index
        if leaf.nodeName() == "LogicalRelation":
            relation = leaf.relation()
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                source_key = relation.location().rootPaths().mkString("\n")
        source_sizes.add((source_key, int(leaf.computeStats().sizeInBytes())))
    return sum(size for _, size in source_sizes)


def _measure_memory_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of ``df`` with a single scan of its columns."""
    size_exprs = [str(8 * (len(df.columns) + 1))]
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(string({quoted(name)})), 0)")
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def is_small(df: DataFrame) -> bool:
    return estimate_source_bytes(df) <= _SMALL_TABLE_BYTES


def is_parquet_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain Parquet scan with no transformations."""
    plan = df._jdf.queryExecution().analyzed()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a manually maintained table, unless it has grown too large."""
    return broadcast(df) if is_small(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a subset of a growing table is within the session's broadcast threshold.

    File sizes decide the clear cases. Otherwise the rows are measured, since the optimizer
    cannot know how much a filter or projection shrinks a wide table.
    """
    threshold = _get_sql_conf(df).autoBroadcastJoinThreshold()
    source_bytes = estimate_source_bytes(df)
    if threshold < source_bytes <= threshold * _MAX_MEASURE_RATIO:
        return _measure_memory_bytes(df) <= threshold * _MEMORY_PER_FILE_BYTE
    return source_bytes <= threshold


def shuffle_width(df: DataFrame) -> int:
    """Return the larger of the default parallelism and the number of shuffle partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, _get_sql_conf(df).numShufflePartitions())


def get_max_split_bytes(df: DataFrame) -> int:
    """Return the session's limit on the file bytes that one task reads."""
    return _get_sql_conf(df).filesMaxPartitionBytes()


def _count_planned_tasks(plan) -> int:
    """Count the tasks in a physical plan from its file splits, or from a repartition of them."""
    match plan.getClass().getSimpleName():
        case "FileSourceScanExec":
            return plan.inputRDD().getNumPartitions()
        case "ShuffleExchangeExec":
            return plan.outputPartitioning().numPartitions()
    return sum(map(_count_planned_tasks, _scala_seq_to_list(plan.children())))


def is_evenly_partitioned(df: DataFrame, tasks: int) -> bool:
    """Return whether ``df`` is a direct file scan with ``tasks`` partitions of similar row count."""
    plan = df._jdf.queryExecution().sparkPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    if (
        plan.getClass().getSimpleName() != "FileSourceScanExec"
        or _count_planned_tasks(plan) != tasks
    ):
        return False
    partition_sizes = [
        n for _, n in df.select().groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes, default=0) * tasks <= _MAX_SKEW_RATIO * sum(
        partition_sizes
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that has too few splits to parallelize expensive per-row work.

    This applies to small inputs, which may be a single row group, and to large unsplittable
    files. Other inputs and streams are returned unchanged, without a shuffle.
    """
    if (
        df.isStreaming
        or not _MIN_REPARTITION_BYTES
        < (source_bytes := estimate_source_bytes(df))
        < _UNKNOWN_SIZE_BYTES
    ):
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_full_splits = source_bytes // get_max_split_bytes(df)
    if num_full_splits < num_cores:
        return df.repartition(num_cores)
    num_tasks = _count_planned_tasks(df._jdf.queryExecution().sparkPlan())
    return (
        df.repartition(num_full_splits) if 0 < 2 * num_tasks <= num_full_splits else df
    )


def with_expensive_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, even if later filters refer to it.

    Predicate pushdown inlines a projected expression into each filter, but it does not inline
    the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))
