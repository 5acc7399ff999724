"""Extract zip archives into rows. Members are streamed, so they can be of any size."""

import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Maximum bytes of a member to buffer in memory or store in a single row.
CHUNK_BYTES = 64 * 2**20

# Exceptions the standard library can raise for an unreadable zip file.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Pairs of (row, approximate size in bytes).
SizedRows = Iterable[tuple[dict, int]]

_BYTES_PER_BATCH = 16 * 2**20
_BYTES_PER_ROW = 1024
_MEMBERS_SCHEMA = pa.schema(
    {
        "member_no": pa.int64(),
        "member_name": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "chunk_no": pa.int64(),
        "file_bytes": pa.binary(),
        "error": pa.string(),
    }
)


def expand_archives(
    archives_df: DataFrame,
    wanted: Callable[[str], bool] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one row per file in each archive, numbered by ``member_no`` since names can repeat.

    A member larger than ``chunk_bytes`` has its size and digest in that row and its content in
    additional rows with a ``chunk_no``. A corrupt member gets an ``error`` instead and does not
    affect the others. An invalid or truncated archive produces one row with an ``error`` and no
    member. Members whose name fails the ``wanted`` predicate are not extracted.
    """
    files_df = archives_df.select(
        "archive_id", "league_id", "archive_name", "file_bytes"
    )
    return map_files(
        files_df,
        partial(_read_members, wanted=wanted, chunk_bytes=chunk_bytes),
        _MEMBERS_SCHEMA,
    )


def is_weekly_workbook(member_name: str) -> bool:
    """Return whether a member is an ``*.xlsx`` file at the root of its archive."""
    return member_name.endswith(".xlsx") and "/" not in member_name


def duplicate_workbooks(archives_df: DataFrame) -> DataFrame:
    """Find duplicate workbook names within each league and count their distinct ``versions``."""
    workbooks_df = expand_archives(archives_df, is_weekly_workbook).where(
        F.col("sha256").isNotNull()
    )
    counts_df = workbooks_df.groupBy("league_id", "member_name").agg(
        F.count("*").alias("copies"),
        F.count_distinct("archive_id").alias("archive_count"),
        F.count_distinct("sha256").alias("versions"),
    )
    return counts_df.where(F.col("copies") > 1)


def map_files(
    files_df: DataFrame, parse: Callable[[bytes], SizedRows], fields: pa.Schema
) -> DataFrame:
    """Replace ``file_bytes`` with the rows ``parse`` yields, using size-limited Arrow batches."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata_batch = batch.drop_columns("file_bytes")
            schema = pa.schema([*metadata_batch.schema, *fields])
            rows, buffered_bytes = [], 0
            for metadata, content in zip(
                metadata_batch.to_pylist(), batch["file_bytes"]
            ):
                for row, size in parse(content.as_py()):
                    rows.append(metadata | row)
                    buffered_bytes += size + _BYTES_PER_ROW
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    metadata_schema = files_df.drop("file_bytes").schema
    return files_df.mapInArrow(
        parse_batches, StructType([*metadata_schema, *from_arrow_schema(fields)])
    )


def open_zip(file: BinaryIO) -> zipfile.ZipFile:
    """Open a zip file, raising ``BadZipFile`` if it is truncated."""
    starts_with_entry = file.read(4) == b"PK\x03\x04"
    archive = zipfile.ZipFile(file)
    # A truncated archive can end in an uncompressed member that is itself a zip file. That member's
    # central directory is then read instead of the archive's, and has no entry at offset 0.
    if starts_with_entry and all(entry.header_offset for entry in archive.infolist()):
        raise zipfile.BadZipFile("the file is cut off")
    return archive


def flat_map_members(
    content: bytes,
    wanted: Callable[[str], bool] | None,
    parse: Callable[[BinaryIO, int], SizedRows],
) -> SizedRows:
    """Yield rows from ``parse(stream, size)`` per matching member, or an error row on failure."""
    try:
        archive = open_zip(io.BytesIO(content))
    except ZIP_ERRORS as error:
        yield make_error_row(error), 0
        return
    files = (entry for entry in archive.infolist() if not entry.filename.endswith("/"))
    for member_no, entry in enumerate(files, start=1):
        if wanted is None or wanted(entry.filename):
            member = {"member_no": member_no, "member_name": entry.filename}
            try:
                with archive.open(entry) as stream:
                    yield from (
                        (member | row, size)
                        for row, size in parse(stream, entry.file_size)
                    )
            except ZIP_ERRORS as error:
                yield member | make_error_row(error), 0


def make_error_row(error: Exception) -> dict:
    """Build the error row for an unreadable file."""
    return {"error": f"{type(error).__name__}: {error}"}


def _read_members(
    content: bytes, wanted: Callable[[str], bool] | None, chunk_bytes: int
) -> SizedRows:
    def read_member(stream: BinaryIO, declared_size: int) -> SizedRows:
        digest, file_bytes = hashlib.sha256(), None
        if declared_size <= chunk_bytes:
            digest.update(file_bytes := stream.read())
        for chunk_no, chunk in enumerate(
            iter(partial(stream.read, chunk_bytes), b""), start=1
        ):
            digest.update(chunk)
            yield {"chunk_no": chunk_no, "file_bytes": chunk}, len(chunk)
        row = {
            "size_bytes": stream.tell(),
            "sha256": digest.hexdigest(),
            "file_bytes": file_bytes,
        }
        yield row, len(file_bytes or b"")

    return flat_map_members(content, wanted, read_member)
