"""DataFrame utilities shared across operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.skew import join_lookup
from rollcall.session import settings_changed
from rollcall.storage import materialize, temporary_steps

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

LOW_RESOURCE_SETTINGS = {
    # Delete shuffle files when the query ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit batch size: sending long texts to Python holds several off-heap copies of each batch.
    _BATCH_BYTES_SETTING: str(12 * 2**20),
}


def store(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files."""
    with settings_changed(frame.sparkSession, LOW_RESOURCE_SETTINGS):
        return materialize(frame)


def materialize_with_small_batches(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame that sends text to Python, using small Arrow batches.

    If the session already uses the small batch limit, the DataFrame is returned unchanged.
    """
    max_bytes = frame.sparkSession.conf.get(_BATCH_BYTES_SETTING)
    return (
        frame
        if max_bytes == LOW_RESOURCE_SETTINGS[_BATCH_BYTES_SETTING]
        else store(frame)
    )


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the ``with`` block on exit.

    Yields a variant of :func:`store` for results that must outlive the block.
    """
    outer_context = copy_context()
    with temporary_steps():
        yield partial(outer_context.run, store)


def row_key(*extra_cols: str) -> Column:
    """Build a non-null 16-byte hash key from ``doc_id``, ``text`` and ``extra_cols``."""
    key_fields = F.struct("doc_id", F.xxhash64("text").alias("text"), *extra_cols)
    return F.unhex(F.md5(F.to_json(key_fields))).alias("row_key")


def with_row_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Pack each row into a ``doc`` struct and add a :func:`row_key`. Select ``doc.*`` to unpack."""
    return docs.select(F.struct("*").alias("doc"), row_key(*extra_cols))


def deduplicate_by_row_key(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep one row per ``row_key`` in ``wanted``. Each task shuffles at most one row per key."""
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    deduplicated = (
        df.withColumn("repeat", row_number).filter("repeat = 1").drop("repeat")
    )
    return deduplicated.join(wanted.select("row_key"), "row_key", "left_semi")


def range_partition(
    df: DataFrame, order_by: Sequence[Column | str], n_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows by ``order_by``. Spark chooses ``n_partitions`` if it is omitted.

    Ties are broken by source partition ID, so rows with the same sort key can be spread across
    multiple partitions.
    """
    with_origin = df.withColumn("_origin", F.spark_partition_id())
    count_args = [] if n_partitions is None else [n_partitions]
    return with_origin.repartitionByRange(*count_args, *order_by, "_origin").drop(
        "_origin"
    )


def with_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group as ``output_col``.

    Rows are split into evenly sized range partitions, so large groups are spread across tasks.
    Each partition is summed independently, then offset by the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so both uses below must read the same materialized copy.
    partitioned = store(
        range_partition(df, [*group_by, *order_by]).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    keys = [*group_by, "_slice"]
    running_total = F.sum("_total").over(
        Window.partitionBy(*group_by).orderBy("_slice")
    )
    offsets = (
        partitioned.groupBy(*keys)
        .agg(F.sum(value).alias("_total"))
        .select(*keys, (running_total - F.col("_total")).alias("_offset"))
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumn("_within", F.sum(value).over(window) - value)
    prefix_sum = (F.col("_offset") + F.col("_within")).alias(output_col)
    return join_lookup(local_sums, offsets, keys).select(*df.columns, prefix_sum)
