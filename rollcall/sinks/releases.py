"""Publish multiple datasets atomically, so readers see all of a run's output or none of it.

Each run writes to its own folder, then commits a small manifest listing what it wrote::

    <output>/data/<run>/<dataset>/part-...
    <output>/releases/0000000007.json

Readers use the highest-numbered release. Data is never overwritten: a rerun supersedes earlier
output with a higher release number, and an interrupted run is invisible to readers. After each
commit, ``<output>/CURRENT.txt`` gives a human-readable list of the release's folders. Concurrent
writers to the same output folder are not supported.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.concurrency import run_concurrently
from rollcall.operators.sieve import anti_join_keys
from rollcall.session import concurrent_output_writers
from rollcall.sinks.formats import FORMATS
from rollcall.storage import Location, OwnFolder

# Compact a dataset's small, recent parts once it reaches this many parts.
MAX_PARTS = 32

POINTER_FILE = "CURRENT.txt"

_RELEASE_COLUMN = "release_no"


@dataclass(frozen=True)
class Dataset:
    """Dataset metadata: format, schema, upsert key and part paths relative to the output folder."""

    file_format: str
    schema: dict
    parts: list[str]
    key: list[str] = field(default_factory=list)

    def paths(self, output: Location) -> list[str]:
        """Return the full path of each part."""
        return [f"{output.uri}/{part}" for part in self.parts]


@dataclass
class Release:
    """A published snapshot of an output folder.

    ``marks`` holds small metadata values, such as input offsets, that are committed atomically
    with the data and so are always consistent with it. ``folders`` tracks files that are not
    datasets.
    """

    output: Location
    number: int = 0
    datasets: dict[str, Dataset] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)

    def read(
        self, name: str, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read a dataset with its stored schema.

        ``key_filter`` is applied first, reducing the work of finding the latest rows per key.
        """
        return self._load(self.datasets[name], key_filter)

    def folder(self, name: str) -> str:
        """Return the full path of an entry in ``folders``."""
        return f"{self.output.uri}/{self.folders[name]}"

    def listing(self) -> str:
        """Return one line per folder in this release, with its name and full path."""
        paths = [(name, path) for name in self.datasets for path in self.paths(name)]
        paths += [(name, self.folder(name)) for name in self.folders]
        return "".join(f"{name}\t{path}\n" for name, path in sorted(paths))

    def paths(self, name: str) -> list[str]:
        """Return the folders that contain a dataset's files."""
        return self.datasets[name].paths(self.output)

    def unused_runs(self) -> list[str]:
        """Return the run folders not referenced by this release, for use by a retention policy."""
        parts = [part for dataset in self.datasets.values() for part in dataset.parts]
        referenced_runs = {
            path.split("/")[1] for path in [*parts, *self.folders.values()]
        }
        data_folder = self.output / "data"
        return [
            f"{data_folder.uri}/{run}"
            for run in data_folder.names()
            if run not in referenced_runs
        ]

    def _load(
        self,
        dataset: Dataset,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(dataset.schema)
        reader = self.output.spark.read.options(**FORMATS[dataset.file_format].read)

        def scan(paths: list[str]) -> DataFrame:
            df = reader.load(paths, dataset.file_format, schema)
            return key_filter(df) if key_filter else df

        base_path, *delta_paths = dataset.paths(self.output)
        if dataset.key and delta_paths:
            df = scan(delta_paths)
            updated_keys_df = df.select(*dataset.key)
            if len(delta_paths) > 1:
                newest_first = Window.partitionBy(*dataset.key).orderBy(
                    F.desc(_RELEASE_COLUMN)
                )
                df = df.withColumn("_age", F.rank().over(newest_first)).filter(
                    "_age = 1"
                )
            # The base part is the largest, so only rows that may match an updated key are shuffled.
            unchanged_df = anti_join_keys(
                scan([base_path]), updated_keys_df, dataset.key
            )
            df = unchanged_df.unionByName(df.drop("_age"))
        else:
            df = scan([base_path, *delta_paths])
        return df.select(
            *(column for column in schema.names if column != _RELEASE_COLUMN)
        )


class DraftRelease(Release):
    """An uncommitted release that can read its own writes before they are published.

    Each dataset can be written once, then appended to or upserted once, per draft. Write methods
    return their input read back from storage, so downstream steps do not recompute it.
    """

    def __init__(self, previous: Release, carry_over: bool) -> None:
        super().__init__(previous.output, previous.number + 1)
        if carry_over:
            self.datasets.update(previous.datasets)
            self.marks.update(previous.marks)
            self.folders.update(previous.folders)
        self.run = OwnFolder(self.output / "data", f"{self.number:010d}")

    def write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create or replace a dataset with ``rows``."""
        self.datasets[name] = self._store(name, rows, file_format, partition_by)
        return self.read(name)

    def write_all(self, datasets: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write independent Parquet datasets concurrently."""
        writes = (partial(self.write, name, df) for name, df in datasets.items())
        return run_concurrently(self.output.spark, *writes)

    def write_split(
        self, rows: DataFrame, target_col: Column, **columns: Sequence[str]
    ) -> None:
        """Route rows to multiple datasets in a single partitioned write.

        ``target_col`` names each row's dataset. Keyword arguments map datasets to their columns.
        """
        folder_name = "_or_".join(columns)
        stored = self._store(
            folder_name,
            rows.withColumn("dataset", target_col),
            partition_by=["dataset"],
        )
        for name, cols in columns.items():
            part = f"{stored.parts[0]}/dataset={name}"
            (self.output / part).make_folder()
            self.datasets[name] = Dataset(
                "parquet", rows.select(*cols).schema.jsonValue(), [part]
            )

    def add_folder(self, name: str) -> str:
        """Register a folder for files published alongside the datasets and return its full path."""
        self.folders[name] = f"data/{self.run.name}/{name}"
        return self.folder(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a dataset."""
        return self.upsert(name, rows, key=[])

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert rows into a dataset, replacing all existing rows with the same ``key``.

        Uses merge-on-read: only the new rows are written, and readers select the latest per key.
        """
        parts = self.datasets[name].parts if name in self.datasets else []
        if len(parts) >= MAX_PARTS:
            parts = self._merge_small_parts(name)
        folder_name = f"{name}.added" if parts else name
        delta = self._store(
            folder_name, rows.withColumn(_RELEASE_COLUMN, F.lit(self.number))
        )
        self.datasets[name] = replace(
            delta, parts=[*parts, *delta.parts], key=list(key)
        )
        return self._load(delta)

    def commit(self) -> None:
        """Publish the draft by writing its manifest and moving it into the releases folder."""
        datasets = {
            name: asdict(dataset) for name, dataset in sorted(self.datasets.items())
        }
        manifest = {"number": self.number, "marks": self.marks, "datasets": datasets}
        staged_manifest = self.run / "_release.json"
        staged_manifest.write_text(json.dumps(manifest | {"folders": self.folders}))
        releases_folder = self.output / "releases"
        releases_folder.make_folder()
        staged_manifest.move_to(releases_folder / f"{self.number:010d}.json")
        (self.output / POINTER_FILE).write_text(self.listing(), overwrite=True)

    def _merge_small_parts(self, name: str) -> list[str]:
        """Compact the newest parts, stopping at an older part larger than their combined size.

        This limits write amplification: a row is rewritten only when its part roughly doubles.
        """
        dataset = self.datasets[name]
        sizes = [(self.output / part).size() for part in dataset.parts]
        start_index = len(sizes) - 2
        while start_index > 0 and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        merged_df = self._load(replace(dataset, parts=dataset.parts[start_index:]))
        merged_df = merged_df.withColumn(_RELEASE_COLUMN, F.lit(self.number - 1))
        return (
            dataset.parts[:start_index] + self._store(f"{name}.merged", merged_df).parts
        )

    def _store(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> Dataset:
        writer = rows.write.format(file_format).options(**FORMATS[file_format].write)
        with (
            concurrent_output_writers(rows.sparkSession)
            if partition_by
            else nullcontext()
        ):
            writer.partitionBy(*partition_by).save(f"{self.run.uri}/{name}")
        return Dataset(
            file_format, rows.schema.jsonValue(), [f"data/{self.run.name}/{name}"]
        )


def get_latest_release(spark: SparkSession, output: str) -> Release:
    """Return the latest release in an output folder, or an empty release 0 if there is none."""
    folder = Location(spark, output)
    manifest_file = (folder / "releases").last("*.json")
    if manifest_file is None:
        return Release(folder)
    manifest = json.loads(manifest_file.read_text())
    datasets = {
        name: Dataset(**fields) for name, fields in manifest["datasets"].items()
    }
    return Release(
        folder,
        manifest["number"],
        datasets,
        manifest["marks"],
        manifest.get("folders", {}),
    )


@contextmanager
def new_release(
    spark: SparkSession, output: str, carry_over: bool = False
) -> Iterator[DraftRelease]:
    """Yield a draft release, committing it on success and rolling it back on an exception.

    With ``carry_over``, the draft starts from the latest release; otherwise it starts empty.
    """
    draft = DraftRelease(get_latest_release(spark, output), carry_over)
    try:
        yield draft
    except Exception:
        draft.run.remove()
        raise
    draft.commit()
