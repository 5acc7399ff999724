"""Sharded tables for integer keys that are too numerous to store as one Spark row each.

A corpus has about as many n-grams as words, so they are shuffled as compressed matrices, with one
Spark row per sender and shard and a few bytes per n-gram. A matrix has one row per field and one
column per entry. Entries are hash-partitioned on the full key, and each sender emits a key only
once, which avoids hot keys.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.llm.arrays import (
    combine_hashes,
    factorize,
    lengths_to_offsets,
    run_offsets,
)

MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "order": pa.int32(),
        "shard": pa.int32(),
        "sender": pa.int64(),
        "payload": pa.binary(),
    }
)
MESSAGE_SPARK_SCHEMA = from_arrow_schema(MESSAGE_ARROW_SCHEMA)

# Values in bytes for glibc's M_TRIM_THRESHOLD and M_MMAP_THRESHOLD.
_ALLOCATOR_OPTIONS = {-1: 2**28, -3: 2**25}


def pack(
    fields: Iterable[np.ndarray], offsets: np.ndarray | None = None
) -> list[bytes]:
    """Compress a matrix of non-negative integers into one payload per segment.

    Without ``offsets``, the whole matrix is one segment. Each byte plane of each field is compressed
    separately. The first field is delta-encoded if it is non-decreasing within every segment.
    """
    fields = iter(fields)
    first_field = next(fields)
    offsets = np.array([0, len(first_field)]) if offsets is None else offsets
    deltas = np.diff(first_field, prepend=0)
    starts = offsets[offsets < len(first_field)]
    deltas[starts] = first_field[starts]
    delta_encoded = bool(deltas.min(initial=0) >= 0)
    widths, planes = [], []
    for field in chain([deltas if delta_encoded else first_field], fields):
        widths.append((int(field.max(initial=1)).bit_length() + 7) // 8)
        field_bytes = np.ascontiguousarray(field, "<i8").view(np.uint8)
        planes += [field_bytes[byte::8].copy().data for byte in range(widths[-1])]
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, stop in pairwise(offsets.tolist()):
        stream = compressor.compressobj(len(planes) * (stop - start))
        parts = [bytes([delta_encoded, len(widths), *widths])]
        for plane in planes:
            parts.append(stream.compress(plane[start:stop]))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        payloads.append(b"".join([*parts, stream.flush()]))
    return payloads


def unpack(payloads: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decompress one or more payloads into a single matrix and per-payload column offsets."""
    _configure_allocator()
    packed = payloads.to_pylist()
    header_size = 2 + packed[0][1]
    sizes = [
        zstandard.frame_content_size(p[header_size:]) // sum(p[2:header_size])
        for p in packed
    ]
    offsets = lengths_to_offsets(sizes)
    decompress = zstandard.ZstdDecompressor().decompress
    matrix = np.zeros((header_size - 2, offsets[-1]), "<i8")
    byte_view = matrix.view(np.uint8).reshape(*matrix.shape, 8)
    for payload, (start, stop) in zip(packed, pairwise(offsets.tolist())):
        delta_encoded = payload[0]
        widths = payload[2:header_size]
        decompressed = np.frombuffer(decompress(payload[header_size:]), np.uint8)
        planes = iter(decompressed.reshape(sum(widths), stop - start))
        for field, width in enumerate(widths):
            for byte in range(width):
                byte_view[field, start:stop, byte] = next(planes)
        if delta_encoded:
            matrix[0, start:stop] = matrix[0, start:stop].cumsum()
    return matrix, offsets


def unpack_all(payloads: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the matrix from :func:`unpack` without the offsets."""
    return unpack(payloads)[0]


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix's distinct columns in ascending order and each input column's dense rank."""
    codes = keys[0].astype(np.int64)
    for field in keys[1:]:
        radix = int(field.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix << len(codes).bit_length() > 2**64:
            _, codes = factorize(codes)
        codes *= radix
        codes += field
    unique_indices, ranks = factorize(codes)
    return keys.take(unique_indices, axis=1), ranks


def sum_by_key(entries: np.ndarray, n_key_fields: int) -> np.ndarray:
    """Group entries by key and sum the remaining fields."""
    keys, ranks = distinct_keys(entries[:n_key_fields])
    totals = np.zeros((len(entries) - n_key_fields, keys.shape[1]), np.int64)
    for total, values in zip(totals, entries[n_key_fields:]):
        np.add.at(total, ranks, values)
    return np.concatenate([keys, totals])


def look_up_values(keys: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return each key's value fields from ``entries``, or zeros if the key is missing."""
    n_entries = entries.shape[1]
    unique_keys, ranks = distinct_keys(
        np.concatenate([entries[: len(keys)], keys], axis=1)
    )
    values = np.zeros((len(entries) - len(keys), unique_keys.shape[1]), np.int64)
    for field, entry_values in zip(values, entries[len(keys) :]):
        field[ranks[:n_entries]] = entry_values
    return values.take(ranks[n_entries:], axis=1)


class Routing:
    """Assigns each of a sender's keys to a shard by hash."""

    def __init__(self, hashes: np.ndarray, shards: int) -> None:
        targets = ((hashes >> 32) * shards >> 32).astype(np.min_scalar_type(shards))
        self.targets = targets
        self.positions = np.argsort(targets, kind="stable")
        self.offsets = run_offsets(targets[self.positions])
        self._shards = targets[self.positions[self.offsets[:-1]]]

    @classmethod
    def of(cls, keys: np.ndarray, shards: int) -> "Routing":
        """Build a routing from a matrix of integer keys."""
        return cls(combine_hashes(*keys.view(np.uint64)), shards)

    def split(self, fields: Iterable[np.ndarray]) -> list[bytes]:
        """Pack the entries into one payload per non-empty shard."""
        return pack((field[self.positions] for field in fields), self.offsets)

    def messages(
        self, order: int, sender: int, payloads: list[bytes]
    ) -> pa.RecordBatch:
        """Wrap the payloads in message rows for Spark to shuffle."""
        count = len(self._shards)
        columns = [[order] * count, self._shards.tolist(), [sender] * count, payloads]
        return pa.record_batch(columns, MESSAGE_ARROW_SCHEMA)

    def gather(self, replies: pa.Table) -> np.ndarray:
        """Unpack the replies from all shards and restore the sender's key order."""
        values = unpack_all(replies.sort_by("shard")["payload"])
        for field in values:
            field[self.positions] = field.copy()
        return values


def partition_by_shard(
    sender: int, keys: np.ndarray, shards: int, *values: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition keys and values into messages whose ``order`` is the number of key fields."""
    routing = Routing.of(keys, shards)
    return routing.messages(len(keys), sender, routing.split([*keys, *values]))


def build_replies(messages: pa.Table, payloads: list[bytes]) -> pa.Table:
    """Return the messages with their payloads replaced."""
    return pa.table(
        [*messages.select(["order", "shard", "sender"]).columns, payloads],
        schema=MESSAGE_ARROW_SCHEMA,
    )


def build_shard_and_replies(
    messages: pa.Table, chunks: list[bytes], payloads: list[bytes]
) -> pa.Table:
    """Return one row with a null sender per shard chunk, followed by the replies to ``messages``."""
    key_columns = (
        messages[name].take([0] * len(chunks)) for name in ("order", "shard")
    )
    shard = [*key_columns, [None] * len(chunks), chunks]
    return pa.concat_tables(
        [
            pa.table(shard, schema=MESSAGE_ARROW_SCHEMA),
            build_replies(messages, payloads),
        ]
    )


def query_shards(
    table: DataFrame,
    requests: DataFrame,
    handler: Callable[[pa.Table, pa.Table], list[bytes]],
    replicas: int = 1,
) -> DataFrame:
    """Cogroup requests with their shard of ``table`` and replace each payload with its reply.

    ``handler`` receives a shard's rows and requests. If there are too many requests for one task,
    set ``replicas`` to replicate each shard and distribute the senders across the copies.
    """

    def handle_requests(shard_rows: pa.Table, shard_requests: pa.Table) -> pa.Table:
        return build_replies(
            shard_requests,
            handler(shard_rows, shard_requests) if len(shard_requests) else [],
        )

    group_keys = ["order", "shard", "replica"]
    replicated = table.withColumn(
        "replica", F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
    )
    salted = requests.withColumn("replica", F.pmod(F.hash("sender"), F.lit(replicas)))
    return (
        replicated.groupBy(*group_keys)
        .cogroup(salted.groupBy(*group_keys))
        .applyInArrow(handle_requests, MESSAGE_SPARK_SCHEMA)
    )


def _configure_allocator() -> None:
    """Make malloc reuse freed memory, as allocating a matrix can cost more than processing it."""
    if sys.platform == "linux" and (
        mallopt := getattr(ctypes.CDLL(None), "mallopt", None)
    ):
        for option, value in _ALLOCATOR_OPTIONS.items():
            mallopt(option, value)
