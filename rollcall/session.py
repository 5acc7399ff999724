"""Spark session builders with configuration tuned for the jobs.

These settings only affect performance; the jobs produce the same results in any session.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Settings that cannot change once a session has started.
_STARTUP_CONFIG = {
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report set has over a hundred stages, and every micro-batch reuses the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

_DEFAULTS = {
    # One league can hold a third of all rows, so split skewed join partitions even if the
    # downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Datasets have only a few output partitions, so concurrent writers avoid a sort.
    _OPEN_FILES_SETTING: "8",
}

# Streaming state grows with the number of players, so store it off-heap in RocksDB.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOCAL_CONFIG = {
    # Transparent huge pages, where available, speed up heap allocation and access.
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    # Ledger rows compress to a few bytes each, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # The default manager spawns subprocesses for every state file on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    # Lets micro-batches, which run in separate sessions, share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session whose master, resources and shared folder come from ``spark-submit``."""
    return _create_session(options or {}, _DEFAULTS | CLUSTER_DEFAULTS)


def create_local_session(
    cores: int, memory: str = "8g", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    resource_config = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return _create_session(
        {**_LOCAL_CONFIG, **resource_config, **(options or {})}, _DEFAULTS
    )


@contextmanager
def settings_changed(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_config = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_config.items():
            spark.conf.set(key, value)


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output file writers, unless they are already enabled.

    Spark would otherwise sort each task's rows by partition columns, spilling on large inputs.
    """
    is_disabled = spark.conf.get(_OPEN_FILES_SETTING) == "0"
    overrides = (
        {_OPEN_FILES_SETTING: _DEFAULTS[_OPEN_FILES_SETTING]} if is_disabled else {}
    )
    return settings_changed(spark, overrides)


def _create_session(
    options: Mapping[str, str], defaults: Mapping[str, str]
) -> SparkSession:
    """Get or create a session, then apply defaults for keys not set by it or the cluster."""
    builder = SparkSession.builder.appName("rollcall").config(
        map={**_STARTUP_CONFIG, **options}
    )
    spark = builder.getOrCreate()
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
