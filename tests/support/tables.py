"""Build input tables from Python rows, and read them without Spark."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rollcall.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "BINARY": pa.binary(),
    "DECIMAL(5,1)": pa.decimal128(5, 1),
}


def create_arrow_table(name, rows):
    """Create an Arrow table from tuples in schema order. Omitted trailing columns are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema((column, ARROW_TYPES[sql_type]) for column, sql_type in columns)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_dataframe(spark, name, rows):
    """Create a DataFrame from rows in the format accepted by :func:`create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(name, rows))


def write_tables(folder, **rows_by_table):
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows_by_table.get(name, [])),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def read_table_dicts(folder, name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_table_tuples(folder, name):
    """Read a Parquet table as tuples in the format accepted by :func:`create_arrow_table`."""
    return [tuple(row.values()) for row in read_table_dicts(folder, name)]


def run_sql(folder, sql):
    """Run a DuckDB query on the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()
