"""Run vectorised operations on small batches of texts inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.llm.arrays import (
    list_offsets,
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    string_bytes,
    string_hashes,
)
from rollcall.operators.sizing import fits_one_task, estimate_input_bytes

# Texts are processed in slices of about this size to bound the size of intermediate arrays.
# A longer text gets its own slice and is never split.
SLICE_BYTES = 2**19

_BYTES_PER_ROW = 64
_MIN_TASK_BYTES = 2**20

Columns = Mapping[str, np.ndarray | pa.Array]


class TextBatch:
    """A batch of non-null texts with byte, code point and word views."""

    def __init__(self, strings: pa.Array) -> None:
        self.strings = strings
        self.bytes, self.byte_offsets = string_bytes(strings)

    def __len__(self) -> int:
        return len(self.strings)

    @cached_property
    def chars(self) -> np.ndarray:
        """The code points of all texts as a flat array."""
        return np.frombuffer(str(self.bytes.data, "utf-8").encode("utf-32-le"), "<u4")

    @cached_property
    def char_offsets(self) -> np.ndarray:
        """The offsets of the texts in :attr:`chars`."""
        return lengths_to_offsets(pc.utf8_length(self.strings).to_numpy())

    @cached_property
    def words(self) -> pa.Array:
        """The words of all texts as a flat array."""
        return self._word_lists.flatten()

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """The offsets of the texts in :attr:`words`."""
        return list_offsets(self._word_lists)

    @cached_property
    def word_owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return segment_ids(self.word_offsets)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return string_hashes(self.words)

    @cached_property
    def _word_lists(self) -> pa.ListArray:
        # Arrow's split emits empty words for empty strings and leading or trailing whitespace.
        trimmed = pc.ascii_trim_whitespace(self.strings)
        non_empty = pc.not_equal(trimmed, "")
        word_lists = pc.ascii_split_whitespace(trimmed.filter(non_empty))
        list_indices = lengths_to_offsets(non_empty.to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(
            word_lists.offsets.take(list_indices), word_lists.values
        )


def text_column(name: str = "text") -> Column:
    """Sanitise a text column for Arrow: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        "text"
    )


def prepare_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, sanitised ``text`` and any extra columns for CPU-intensive processing.

    A table of a few megabytes is often a single row group, so it needs a shuffle to use multiple
    cores. Larger tables keep their input partitioning.
    """
    df = docs.select(F.col("doc_id").cast("long"), text_column(), *extra_cols)
    if fits_one_task(docs):
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        if (
            n_partitions := min(n_cores, estimate_input_bytes(docs) // _MIN_TASK_BYTES)
        ) > 1:
            return df.repartition(n_partitions, "doc_id")
    return df


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Split batches with a ``text`` column into slices of about ``slice_bytes`` bytes."""
    for batch in batches:
        row_bytes = pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW
        for row_slice in slice_by_weight(row_bytes, slice_bytes):
            yield batch[row_slice], TextBatch(batch["text"][row_slice])


def make_text_udf(
    compute: Callable[[TextBatch], Columns],
    schema: pa.Schema,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that returns a struct of results per text. Texts must not be null."""

    def apply(strings: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch({"text": strings})], slice_bytes)
        results = [
            to_record_batch(compute(texts), schema).to_struct_array()
            for _, texts in slices
        ]
        return pa.concat_arrays(results) if results else pa.array([], pa.struct(schema))

    return F.arrow_udf(apply, from_arrow_schema(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named columns, ordered and cast to match ``schema``."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)
