"""Assign row numbers within groups without sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.sizing import fits_one_task, materialize_if_large, rows_per_task
from rollcall.operators.skew import join_lookup
from rollcall.schemas import LEADERBOARD_KEY
from rollcall.storage import COMPACT_CODEC, materialize


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    rank_column: str = "place",
    small_groups: bool = False,
) -> DataFrame:
    """Add each row's 1-based rank within its group, as a long. ``order_by`` must break all ties.

    A window sorts each group in a single task. Unless the caller guarantees ``small_groups`` or the
    whole input is known to fit one task, ``df`` is materialized eagerly and its groups are counted.
    Only groups too large for one task are ranked by range partitioning.
    """
    rank = (
        F.row_number()
        .over(Window.partitionBy(*group_by).orderBy(*order_by))
        .cast("long")
    )
    if small_groups or fits_one_task(df):
        return df.withColumn(rank_column, rank)
    if not group_by:
        return rank_by_range_partition(df, group_by, order_by, rank_column)
    df = materialize(df, COMPACT_CODEC)
    group_sizes = df.groupBy(*group_by).agg(F.count("*").alias("_rows"))
    large_groups = materialize(
        group_sizes.filter(F.col("_rows") > rows_per_task(df)).drop("_rows")
    )
    if large_groups.isEmpty():
        return df.withColumn(rank_column, rank)
    ranked_large = rank_by_range_partition(
        join_lookup(df, large_groups, group_by, "left_semi"),
        group_by,
        order_by,
        rank_column,
    )
    return (
        join_lookup(df, large_groups, group_by, "left_anti")
        .withColumn(rank_column, rank)
        .union(ranked_large)
    )


def build_leaderboard(df: DataFrame, name_column: str, *measures: str) -> DataFrame:
    """Rank rows per league and timeframe by descending measures, then by name with nulls first."""
    order_by = [*(F.desc(measure) for measure in measures), name_column]
    return with_rank(df, LEADERBOARD_KEY, order_by)


def rank_by_range_partition(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    rank_column: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rank rows within range partitions, offset by their group's row count in earlier partitions.

    Spark chooses the number of partitions unless ``num_partitions`` is given.
    """
    partition_args = [] if num_partitions is None else [num_partitions]
    # Range boundaries are sampled, so both uses below must read the same materialized copy.
    partitioned = materialize(
        df.repartitionByRange(*partition_args, *group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    offset_key = [*group_by, "_slice"]
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*group_by).orderBy("_slice")
    ) - F.col("_rows")
    # Once the offsets are materialized, Spark knows they are small and can join without a shuffle.
    offsets = materialize_if_large(
        partitioned.groupBy(*offset_key)
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(*offset_key, (preceding_rows - F.col("_first") + 1).alias("_offset"))
    )
    rank = F.col("_serial") + F.col("_offset")
    return join_lookup(partitioned, offsets, offset_key).select(
        *df.columns, rank.alias(rank_column)
    )
