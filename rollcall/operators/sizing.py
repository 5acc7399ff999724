"""Size checks that operators use to choose between single-task and distributed strategies."""

from math import ceil

from pyspark.sql import DataFrame

from rollcall.storage import COMPACT_CODEC, materialize

# Session setting: the maximum stored input size, in bytes, to process in a single task.
SINGLE_TASK_BYTES_SETTING = "spark.rollcall.singleTaskBytes"
SINGLE_TASK_BYTES = 32 * 2**20

_COSTLY_BYTES_PER_TASK = 16 * 2**20
_STORED_BYTES_PER_ROW = 32

# The size Spark reports for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the total stored size of a DataFrame's sources, or None if unknown. Runs no job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
    return total_bytes if total_bytes < _UNKNOWN_BYTES else None


def rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows to process in a single task."""
    return _bytes_per_task(df) // _STORED_BYTES_PER_ROW


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the whole input, and therefore any group, is known to fit a single task."""
    input_bytes = estimate_input_bytes(df)
    return input_bytes is not None and input_bytes <= _bytes_per_task(df)


def groups_fit_one_task(df: DataFrame, *keys: str) -> bool:
    """Return whether every group fits a single task. Runs a job; ``df`` should be materialized."""
    return df.groupBy(*keys).count().filter(f"count > {rows_per_task(df)}").isEmpty()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the whole input is known to be within the session's broadcast threshold."""
    input_bytes = estimate_input_bytes(df)
    conf = df._jdf.sparkSession().sessionState().conf()
    return input_bytes is not None and input_bytes <= conf.autoBroadcastJoinThreshold()


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless its input is small enough to read again."""
    return df if fits_one_task(df) else materialize(df, COMPACT_CODEC)


def estimate_task_count(bytes_per_task: int, min_tasks: int, *dfs: DataFrame) -> int:
    """Estimate a task count by input size, from ``min_tasks`` up to the shuffle partition count."""
    shuffle_partitions = int(
        dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sizes = [estimate_input_bytes(df) for df in dfs]
    estimated_tasks = (
        shuffle_partitions if None in sizes else ceil(sum(sizes) / bytes_per_task)
    )
    return max(min_tasks, min(estimated_tasks, shuffle_partitions))


def repartition_for_compute(
    df: DataFrame, *keys: str, min_partitions: int = 1
) -> DataFrame:
    """Repartition by ``keys`` before compute-heavy work, with at least one partition per core.

    Without an explicit count, Spark would coalesce partitions by byte size. Set ``min_partitions``
    when the DataFrame is known to be much larger than its stored input.
    """
    min_partitions = max(
        min_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(
        estimate_task_count(_COSTLY_BYTES_PER_TASK, min_partitions, df), *keys
    )


def _bytes_per_task(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SINGLE_TASK_BYTES_SETTING, str(SINGLE_TASK_BYTES))
    )
