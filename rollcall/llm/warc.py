"""Read and write WARC files (ISO 28500) as DataFrames of records.

A record consists of ``head`` (the version line and header fields as text) and ``block`` (the
content bytes). Headers are built and parsed with column expressions; Python tasks only handle
hashing and I/O.
"""

import base64
import hashlib
import io
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.llm.frames import LOW_RESOURCE_SETTINGS
from rollcall.session import settings_changed
from rollcall.storage import Location
from rollcall.task_files import create_file, open_file

_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "number": pa.int64(),
        "head": pa.string(),
        "block": pa.binary(),
        "digest": pa.string(),
        "problem": pa.string(),
    }
)
_BATCH_BYTES = 2**22
_MAX_HEADER_BYTES = 2**20
_MAX_BLOCK_BYTES = 2**31 - 2**23
_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31
# Keep reads small so the unused data after each gzip member is cheap to copy.
_READ_BYTES = 2**14
_HEADER_PATTERN = re.compile(
    rb"[\r\n]*+(WARC/(?:[^\n]*+\n(?!\r?\n))*+[^\r\n]*+)\r?\n\r?\n"
)
_CONTENT_LENGTH_PATTERN = re.compile(rb"\n(?i:content-length):[ \t]*([0-9]{1,18})\b")
_LINE_FOLD_PATTERN = re.compile(rb"\r?\n[ \t]+")


def field(name: str, header: Column | str = "head") -> Column:
    """Return the first value of a WARC or HTTP header (case-insensitive), or null if absent."""
    value = F.regexp_extract(header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def parse_header_fields(header: Column | str = "head") -> Column:
    """Return the ``name`` and ``value`` of every header field, preserving order and duplicates."""
    pattern = F.lit(r"\n([^:\r\n]+):[ \t]*([^\r\n]*)")
    names, values = (F.regexp_extract_all(header, pattern, group) for group in (1, 2))
    return F.arrays_zip(names.alias("name"), values.alias("value"))


def sha1_digest(content: bytes) -> str:
    """Return a digest in the conventional WARC format: ``sha1:`` and 32 Base32 characters."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def make_record_id(name: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def make_header(fields: Mapping[str, Column]) -> Column:
    """Build a header from the non-null fields, replacing line breaks in values with spaces."""
    lines = [F.lit("WARC/1.1")]
    for name, value in fields.items():
        for line_break in "\r\n":
            value = F.replace(value, F.lit(line_break), F.lit(" "))
        lines.append(F.concat(F.lit(f"{name}: "), value))
    return F.concat_ws("\r\n", *lines).alias("head")


def write_warc(records: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Write records to a new folder, one gzip member each, and return the record count per file.

    The block digest and length are appended to headers that lack ``Content-Length``. Null blocks
    are written as empty, and rows with a null ``head`` are dropped. Each task writes one file per
    ``series`` (such as ``warc`` or ``warc.wet``), overwriting the output of earlier attempts. The
    manifest is saved under ``_files`` once all files are complete.
    """
    root = Location(records.sparkSession, folder)
    if root.names():
        raise FileExistsError(f"{root.uri} is not empty")
    write_partition = partial(_write_files, folder=root.uri, level=level)
    header = F.col("head").cast("binary")
    block = F.coalesce("block", F.lit(b"")).alias("block")
    valid_records = records.dropna(subset="head").select("series", header, block)
    manifest_uri = (root / "_files" / "list").uri
    with settings_changed(records.sparkSession, LOW_RESOURCE_SETTINGS):
        valid_records.mapInArrow(
            write_partition, "file string, records long"
        ).write.parquet(manifest_uri)
    return records.sparkSession.read.parquet(manifest_uri)


def read_warc(spark: SparkSession, folder: str, pattern: str = "*.warc*") -> DataFrame:
    """Recursively read plain or gzipped WARC files, tagging records with ``file`` and ``number``.

    Files are streamed, so they can be any size. ``digest`` is computed from each block as read.
    A corrupt file yields the records before the corruption, then one row with the error message
    in ``problem`` and a null ``head`` and ``block``.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(
        _read_files, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    prefix = f"part-{TaskContext.get().partitionId():08d}"
    files = {}
    counts = Counter()
    with ExitStack() as stack:
        for batch in batches:
            columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            for series, header, block in zip(*columns):
                if not _CONTENT_LENGTH_PATTERN.search(header):
                    header += b"\r\nWARC-Block-Digest: " + sha1_digest(block).encode()
                    header += b"\r\nContent-Length: %d" % len(block)
                content = b"\r\n\r\n".join([header, block, b""])
                file_name = f"{prefix}.{series}.gz"
                if file_name not in files:
                    files[file_name] = stack.enter_context(
                        create_file(f"{folder}/{file_name}")
                    )
                files[file_name].write(zlib.compress(content, level, _GZIP_WINDOW))
                counts[file_name] += 1
    if counts:
        yield pa.record_batch({"file": list(counts), "records": list(counts.values())})


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (
        unquote(path) for batch in batches for path in batch["path"].to_pylist()
    ):
        for record_index, (header, block, error) in enumerate(_read_file_records(path)):
            rows.append(
                (
                    path,
                    record_index,
                    header,
                    block,
                    header and sha1_digest(block),
                    error,
                )
            )
            buffered_bytes += len(header or "") + len(block or b"")
            if buffered_bytes > _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORDS_SCHEMA)


def _read_file_records(
    path: str,
) -> Iterator[tuple[str | None, bytes | None, str | None]]:
    with open_file(path) as file:
        try:
            for header, block in _parse_records(
                _iter_decompressed_chunks(io.BufferedReader(file, 2**20))
            ):
                yield header, block, None
        except (ValueError, zlib.error) as error:
            yield None, None, str(error)


def _iter_decompressed_chunks(file: io.BufferedReader) -> Iterator[bytes]:
    """Yield a file's bytes in chunks, decompressing them if the file consists of gzip members."""
    is_gzip = file.peek(2).startswith(_GZIP_MAGIC)
    decompressor = None
    while chunk := file.read(_READ_BYTES):
        while is_gzip and chunk:
            decompressor = decompressor or zlib.decompressobj(_GZIP_WINDOW)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
        yield chunk
    if decompressor:
        raise ValueError("the file ends within a gzip member")


def _parse_records(chunks: Iterator[bytes]) -> Iterator[tuple[str, bytes]]:
    buffer, record_end = bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        while len(buffer) >= record_end and (match := _HEADER_PATTERN.match(buffer)):
            header = match[1]
            if (
                not (length := _CONTENT_LENGTH_PATTERN.search(header))
                or int(length[1]) > _MAX_BLOCK_BYTES
            ):
                raise ValueError(
                    "a record has no length, or one beyond the 2 GB that a row holds"
                )
            if (record_end := match.end() + int(length[1])) <= len(buffer):
                if b"\n " in header or b"\n\t" in header:
                    header = _LINE_FOLD_PATTERN.sub(b" ", header)
                yield header.decode(errors="replace"), bytes(
                    buffer[match.end() : record_end]
                )
                del buffer[:record_end]
                record_end = 0
        if not record_end and len(buffer) > _MAX_HEADER_BYTES:
            break
    if buffer.strip():
        raise ValueError("what follows is not a complete WARC record")
