"""Store the token ids of a corpus with random access to individual documents.

Each document is one zstandard frame. Short frames compress poorly on their own, so all frames
share a dictionary trained on serialized id arrays. The folder layout is:

``dictionary.zstd``
    The shared compression dictionary.
``shards/*.bin``
    The dictionary's SHA-256, then frames of little-endian ids in ascending ``doc_id`` order.
``index/``
    Parquet, one row per document: ``doc_id``, ``file``, ``offset`` and ``length`` of its frame,
    ``n_tokens``, and ``start``, the total token count of all preceding documents.
``manifest.json``
    The token id dtype and the dictionary and tokenizer hashes. Written last.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    slice_by_weight,
    run_offsets,
)
from rollcall.llm.encoding import Encoder, id_type
from rollcall.llm.frames import range_partition, store
from rollcall.llm.pieces import CACHE_SLICE_BYTES
from rollcall.llm.texts import to_record_batch, text_column, iter_text_slices
from rollcall.llm.workers import releasing_memory
from rollcall.operators.sizing import estimate_task_count
from rollcall.storage import Location, temporary_steps
from rollcall.task_files import create_file, open_file

_SHARD_INPUT_BYTES = 64 * 2**20
_SMALLEST_SHARD_INPUT_BYTES = 2 * 2**20
_SHORT_DOCUMENT_BYTES = 4096
_IDS_PER_BATCH = 2**20

_FRAMES = pa.schema(
    {
        "doc_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "n_tokens": pa.int64(),
        "start": pa.int64(),
    }
)


class TokenFiles:
    """Reader for a fully written folder of token files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = Location(spark, folder)
        self.manifest = json.loads((self.folder / "manifest.json").read_text())
        self.index = spark.read.parquet((self.folder / "index").uri)

    def read(
        self, entries: DataFrame | None = None, as_bytes: bool = False
    ) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for the given :attr:`index` rows (default: all).

        Only the requested frames are read. ``ids`` is an array or, with ``as_bytes``, little-endian
        unsigned 32-bit integers. A dictionary mismatch or a corrupt frame raises an error.
        """
        dictionary = (self.folder / "dictionary.zstd").read_bytes()
        if hashlib.sha256(dictionary).hexdigest() != self.manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {self.folder.uri} is not the one it was made with"
            )
        read_partition = partial(
            _read_frames,
            folder=self.folder.uri,
            dictionary=dictionary,
            dtype=self.manifest["id_type"],
            as_bytes=as_bytes,
        )
        # The index is much smaller than the frames, so size tasks by shard count, not index size.
        sorted_entries = (
            (self.index if entries is None else entries)
            .select(*_FRAMES.names)
            .repartitionByRange(self.manifest["shards"], "start")
            .sortWithinPartitions("start")
        )
        ids_sql_type = "binary" if as_bytes else "array<int>"
        schema = f"doc_id long, start long, ids {ids_sql_type}"
        return sorted_entries.mapInArrow(releasing_memory(read_partition), schema)


@temporary_steps()
def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    dictionary_bytes: int = 2**16,
    dictionary_sample: int = 1000,
    level: int = 3,
) -> TokenFiles:
    """Tokenize each document, append ``end_id``, and write to a folder with no existing index.

    The dictionary is trained on at most ``dictionary_sample`` documents of up to 4 KB. If there are
    too few to train on, the raw samples are used as the dictionary. Null or empty text is encoded
    as just the end id. Every row is written: null ``doc_id`` values sort last, and duplicates are
    ordered by text hash. A retried task writes a new file, so only files in the index are valid.
    """
    spark = docs.sparkSession
    root = Location(spark, folder)
    if (root / "index").exists():
        raise FileExistsError(f"{root.uri} already holds token files")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = id_type(tokenizer_json, end_id)
    encoding = spark.sparkContext.broadcast((tokenizer_json, end_id, dtype))
    rows = docs.select(F.col("doc_id").cast("long"), text_column())
    dictionary = _train_dictionary(rows, encoding, dictionary_sample, dictionary_bytes)

    cores = spark.sparkContext.defaultParallelism
    min_shards = min(cores, estimate_task_count(_SMALLEST_SHARD_INPUT_BYTES, 1, rows))
    num_shards = estimate_task_count(_SHARD_INPUT_BYTES, min_shards, rows)
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    write_partition = partial(
        _write_shard,
        folder=root.uri,
        encoding=encoding,
        dictionary=dictionary,
        level=level,
    )
    frame_index = store(
        range_partition(rows, sort_keys, num_shards)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(releasing_memory(write_partition), from_arrow_schema(_FRAMES))
    )
    _with_corpus_offsets(frame_index).write.parquet((root / "index").uri)
    (root / "dictionary.zstd").write_bytes(dictionary)
    manifest = {
        "id_type": dtype,
        "end_id": end_id,
        "shards": num_shards,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
    }
    (root / "manifest.json").write_text(json.dumps(manifest, indent=2))
    return TokenFiles(spark, folder)


def _train_dictionary(
    rows: DataFrame, encoding: Broadcast, count: int, size: int
) -> bytes:
    @releasing_memory
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(*encoding.value)
        for _, texts in iter_text_slices(batches, CACHE_SLICE_BYTES):
            yield pa.record_batch({"ids": [ids.tobytes() for ids in encode(texts)]})

    short_docs = rows.where(F.octet_length("text") <= _SHORT_DOCUMENT_BYTES)
    sampled = (
        short_docs.withColumn("lot", F.xxhash64("doc_id", "text"))
        .orderBy("lot")
        .limit(count)
    )
    samples = sorted(
        sampled.mapInArrow(serialize, "ids binary").toArrow()["ids"].to_pylist()
    )
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _with_corpus_offsets(frame_index: DataFrame) -> DataFrame:
    """Convert per-file token offsets to corpus offsets. The global window has one row per file."""
    file_totals = frame_index.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    file_start = F.sum("ids").over(Window.orderBy("file")) - F.col("ids")
    joined = frame_index.join(
        file_totals.select("file", file_start.alias("before")), "file"
    )
    return joined.withColumn("start", F.col("start") + F.col("before")).select(
        *_FRAMES.names
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoding: Broadcast,
    dictionary: bytes,
    level: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = (
        f"shards/{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.bin"
    )
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    encode, ids_written = Encoder(*encoding.value), 0
    with create_file(f"{folder}/{file_name}") as file:
        file.write(hashlib.sha256(dictionary).digest())
        for rows, texts in iter_text_slices(
            chain([first_batch], batches), CACHE_SLICE_BYTES
        ):
            documents = encode(texts)
            frames = [compressor.compress(ids.tobytes()) for ids in documents]
            byte_offsets = file.tell() + lengths_to_offsets(
                [len(frame) for frame in frames]
            )
            token_offsets = ids_written + lengths_to_offsets(
                [len(ids) for ids in documents]
            )
            file.write(b"".join(frames))
            ids_written = token_offsets[-1]
            entries = {
                "doc_id": rows["doc_id"],
                "file": pa.repeat(file_name, len(rows)),
                "offset": byte_offsets[:-1],
                "length": np.diff(byte_offsets),
                "n_tokens": np.diff(token_offsets),
                "start": token_offsets[:-1],
            }
            yield to_record_batch(entries, _FRAMES)


def _read_frames(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    dtype: str,
    as_bytes: bool,
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    digest = hashlib.sha256(dictionary).digest()
    for batch in filter(len, batches):
        file_bounds = run_offsets(
            pc.dictionary_encode(batch["file"]).indices.to_numpy()
        )
        for entries in (batch[start:stop] for start, stop in pairwise(file_bounds)):
            path = f"{folder}/{entries['file'][0]}"
            with open_file(path) as file:
                if file.read(len(digest)) != digest:
                    raise ValueError(f"{path} was written with another dictionary")
                for row_slice in slice_by_weight(
                    entries["n_tokens"].to_numpy(), _IDS_PER_BATCH
                ):
                    frames = _iter_frame_bytes(file.read_at, entries[row_slice])
                    ids = [np.frombuffer(decompress(frame), dtype) for frame in frames]
                    metadata = entries[row_slice].select(["doc_id", "start"])
                    yield metadata.append_column(
                        "ids", _build_token_id_array(ids, as_bytes)
                    )


def _iter_frame_bytes(
    read_at: Callable[[int, int], bytes], entries: pa.RecordBatch
) -> Iterator[bytes]:
    """Yield the frame for each index entry, coalescing contiguous frames into a single read."""
    offsets = entries["offset"].to_numpy()
    bounds = lengths_to_offsets(entries["length"].to_numpy())
    for run_start, run_stop in pairwise(run_offsets(offsets - bounds[:-1])):
        buffer_offsets = (bounds[run_start : run_stop + 1] - bounds[run_start]).tolist()
        buffer = read_at(buffer_offsets[-1], offsets[run_start])
        yield from (buffer[start:end] for start, end in pairwise(buffer_offsets))


def _build_token_id_array(documents: list[np.ndarray], as_bytes: bool) -> pa.Array:
    if as_bytes:
        return pa.array([ids.astype("<u4").tobytes() for ids in documents], pa.binary())
    offsets = lengths_to_offsets([len(ids) for ids in documents])
    return to_list_array(np.concatenate(documents).astype(np.int32), offsets)
