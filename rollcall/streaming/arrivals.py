"""Parquet file stream sources, and backfills that replay stored tables through them."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import pairwise
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollcall.concurrency import run_concurrently
from rollcall.operators.sizing import estimate_task_count
from rollcall.session import settings_changed
from rollcall.storage import Location, OwnFolder

_MIN_STATE_PARTITIONS = 4
_BYTES_PER_STATE_PARTITION = 2 * 2**20

# Prevents concurrent backfills from reading each other's overrides as the session's own config.
_query_start_lock = Lock()


def read_file_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder recursively, at most ``max_files`` per micro-batch."""
    Location(spark, input_path).make_folder()
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(input_path)


def backfill(
    start_query: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    time_column: str,
    folder: str,
    num_slices: int = 3,
) -> None:
    """Replay stored tables in event-time order through a job that takes one stream per table.

    The tables are split once into aligned time slices, which are staged in ``<folder>/backlog``.
    Each slice is moved to ``<folder>/inbox/<table index>`` and fully processed before the next,
    so no row arrives late. A rerun processes any pending slices, plus one new slice if the tables
    now contain rows later than the last one.
    """
    spark = tables[0].sparkSession
    root = Location(spark, folder)
    backlog, inbox = root / "backlog", root / "inbox"
    start, end = _get_time_range(tables, time_column)
    temp_folder = OwnFolder(root, "backlog")
    if not backlog.exists():
        bounds = [
            start + (end - start) * index // num_slices
            for index in range(num_slices + 1)
        ]
        _write_time_slices(tables, time_column, bounds, 0, temp_folder)
        temp_folder.move_to(backlog)
    elif (last_end := int(backlog.names()[-1].rpartition("_")[2])) < end:
        _write_time_slices(
            tables, time_column, [last_end, end], len(backlog.names()), temp_folder
        )
        (slice_name,) = temp_folder.names()
        (temp_folder / slice_name).move_to(backlog / slice_name)
        temp_folder.remove()
    streams = [
        read_file_stream(spark, f"{inbox.uri}/{table_index}", table.schema)
        for table_index, table in enumerate(tables)
    ]
    for slice_name in backlog.names():
        for table_index in (backlog / slice_name).names():
            (backlog / slice_name / table_index).move_to(
                inbox / table_index / slice_name
            )
        with _query_start_lock, settings_changed(
            spark, _state_partition_config(tables)
        ):
            query = start_query(*streams)
        query.awaitTermination()


def _get_time_range(tables: Sequence[DataFrame], time_column: str) -> tuple[int, int]:
    """Return the ``[start, end)`` time range across all tables, in epoch microseconds."""
    micros = F.unix_micros(time_column).alias("at")
    times_df = reduce(DataFrame.union, (table.select(micros) for table in tables))
    min_time, max_time = times_df.agg(
        F.zeroifnull(F.min("at")), F.zeroifnull(F.max("at"))
    ).first()
    return min_time, max_time + 1


def _write_time_slices(
    tables: Sequence[DataFrame],
    time_column: str,
    bounds: list[int],
    start_index: int,
    folder: Location,
) -> None:
    """Write the rows between consecutive bounds to folders named by slice index and end time."""
    ts, writes = F.col(time_column), []
    for slice_index, (start, end) in enumerate(pairwise(bounds), start_index):
        in_range = (ts >= F.timestamp_micros(F.lit(start))) & (
            ts < F.timestamp_micros(F.lit(end))
        )
        for table_index, table in enumerate(tables):
            path = f"{folder.uri}/{slice_index:06d}_until_{end}/{table_index}"
            writes.append(partial(table.filter(in_range).write.parquet, path))
    run_concurrently(folder.spark, *writes)


def _state_partition_config(tables: Sequence[DataFrame]) -> dict[str, str]:
    """Return the shuffle partition config for a query to inherit from the session at startup.

    Every state partition writes files in every micro-batch, so small backfills use fewer
    partitions than the session default.
    """
    num_partitions = estimate_task_count(
        _BYTES_PER_STATE_PARTITION, _MIN_STATE_PARTITIONS, *tables
    )
    return {"spark.sql.shuffle.partitions": str(num_partitions)}
