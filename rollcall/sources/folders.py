"""Read uploaded files from a folder into DataFrames that match the upload tables.

A file's league is inferred from its parent folder, as in ``17/autumn.zip`` or
``league_id=17/autumn.zip``. Other files fall back to ``default_league``, so a single league can
use one flat folder. Following Spark's convention, names that start with ``.`` or ``_`` are
ignored. Executors list and read the files, so the folder must be on a file system that PyArrow
can access.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.storage import Location, materialize
from rollcall.task_files import list_folder, open_file

DEFAULT_LEAGUE = 1

_BYTES_PER_TASK = 16 * 2**20
_FILE_OPEN_COST_BYTES = 2**12
# Paths are relative to the upload root. Folders have a null length.
_ENTRIES_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "at": pa.timestamp("us", "UTC")}
)


def read_archive_folder(
    spark: SparkSession, folder: str, default_league: int = DEFAULT_LEAGUE
) -> DataFrame:
    """Recursively read ``*.zip`` files into a DataFrame with the ``zip_archives`` columns."""
    uploads_df = _read_uploads(spark, folder, ".zip", default_league)
    return uploads_df.withColumnsRenamed(
        {"upload_id": "archive_id", "file_name": "archive_name"}
    )


def read_workbook_folder(
    spark: SparkSession, folder: str, default_league: int = DEFAULT_LEAGUE
) -> DataFrame:
    """Recursively read ``*.xlsx`` files into a DataFrame with the ``workbook_files`` columns."""
    uploads_df = _read_uploads(spark, folder, ".xlsx", default_league)
    return uploads_df.withColumnRenamed("upload_id", "workbook_id")


def _read_uploads(
    spark: SparkSession, folder: str, suffix: str, default_league: int
) -> DataFrame:
    root = Location(spark, folder).uri
    parallelism = spark.sparkContext.defaultParallelism
    entries_df = spark.createDataFrame(
        pa.Table.from_pylist([{"path": ""}], _ENTRIES_SCHEMA)
    )
    # List the root in a single task, then list the league folders recursively in parallel.
    for recursive in (False, True):
        list_entries = partial(
            _expand_folders, root=root, suffix=suffix, recursive=recursive
        )
        partitioned_df = (
            entries_df.repartition(parallelism, "path") if recursive else entries_df
        )
        entries_df = partitioned_df.mapInArrow(
            list_entries, from_arrow_schema(_ENTRIES_SCHEMA)
        )
    files_df = materialize(entries_df.where(F.col("length").isNotNull()))
    cost_bytes = (
        files_df.agg(F.sum(F.col("length") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    partitioned_df = files_df.repartition(
        max(parallelism, ceil(cost_bytes / _BYTES_PER_TASK)), "path"
    )
    output_schema = from_arrow_schema(
        _ENTRIES_SCHEMA.append(pa.field("file_bytes", pa.binary()))
    )
    league_id = F.regexp_extract("path", r"/(?:league_id=)?(-?[0-9]+)/[^/]*\z", 1)
    # Materialize so downstream steps get a consistent snapshot and accurate size statistics.
    return materialize(
        partitioned_df.mapInArrow(
            partial(_read_files, root=root), output_schema
        ).select(
            F.xxhash64("path").alias("upload_id"),
            F.ifnull(league_id.try_cast("long"), F.lit(default_league)).alias(
                "league_id"
            ),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("at").alias("uploaded_at"),
            "file_bytes",
        )
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root: str, suffix: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder with its entries. Empty files are kept: they indicate failed uploads."""
    for batch in batches:
        yield batch.filter(batch["length"].is_valid()).cast(_ENTRIES_SCHEMA)
        for folder in batch["path"].filter(batch["length"].is_null()).to_pylist():
            entries = [
                {"path": folder + path, "length": info.size, "at": info.mtime}
                for path, info in list_folder(root + folder, recursive).items()
                if "/." not in path and "/_" not in path
                if path.endswith(suffix) or not info.is_file
            ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRIES_SCHEMA)


def _read_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, path in enumerate(batch["path"].to_pylist()):
            with open_file(root + path) as file:
                yield batch[index : index + 1].append_column(
                    "file_bytes", pa.array([file.read()])
                )
