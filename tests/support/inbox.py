"""File source for Structured Streaming tests."""

import pyarrow.parquet as pq

from rollcall.schemas import TABLE_SCHEMAS
from rollcall.streaming.arrivals import read_file_stream
from tests.support.tables import create_arrow_table


class FileStreamSource:
    """An input directory that tests write rows to, and the streaming DataFrame that reads it."""

    def __init__(self, spark, base_dir, table):
        self.folder, self.table = base_dir / table, table
        self.stream = read_file_stream(spark, str(self.folder), TABLE_SCHEMAS[table])

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            create_arrow_table(self.table, rows), self.folder / ".incomplete"
        )
        (self.folder / ".incomplete").rename(self.folder / f"{file_index}.parquet")
