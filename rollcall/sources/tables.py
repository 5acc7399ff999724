"""Read input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.schemas import TABLE_SCHEMAS
from rollcall.storage import Location


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which can be a single file or a folder of files.

    Falls back to ``<name>.csv`` with a header row, for manually maintained tables such as venue
    lists and aliases.
    """
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    parquet_path = f"{folder}/{name}.parquet"
    csv_path = f"{folder}/{name}.csv"
    if Location(spark, parquet_path).exists():
        return reader.parquet(parquet_path)
    if Location(spark, csv_path).exists():
        return reader.csv(
            csv_path,
            header=True,
            escape='"',
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
    raise FileNotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from a folder, in the given order."""
    return [read_table(spark, folder, name) for name in names]
