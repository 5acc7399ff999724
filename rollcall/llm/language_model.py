"""Score documents with a Katz backoff n-gram model trained on a whole corpus.

The probability of a stored n-gram is its Good-Turing discounted count divided by the count of its
context. Any other n-gram gets the probability of its suffix times the context's backoff weight,
which is chosen so that the probabilities for each context sum to 1 (Katz, 1987). The mass
discounted from the unigrams is the probability of an unknown word.

Nothing that grows with the corpus is broadcast or collected. Each order is a sharded table; a block
of documents looks up its distinct n-grams in the shards and then scores its tokens.

The highest-order n-grams make up most of a model and are about as large as the corpus. To limit
disk usage they are counted separately and written once, and the backoff weights of their contexts
are computed in several passes, each covering a subset of the shards.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.llm.arrays import (
    factorize,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
)
from rollcall.llm.frames import store, working_tables
from rollcall.llm.shards import (
    MESSAGE_SPARK_SCHEMA,
    MESSAGE_ARROW_SCHEMA,
    Routing,
    query_shards,
    distinct_keys,
    pack,
    partition_by_shard,
    build_shard_and_replies,
    sum_by_key,
    unpack,
    unpack_all,
    look_up_values,
)
from rollcall.llm.vocabulary import (
    BLOCK_BYTES,
    encode_blocks,
    build_vocabulary,
    count_block_tokens,
    build_word_blocks,
)
from rollcall.storage import Location

SHARD_TOKENS = 1_000_000

# Counts above this are considered reliable and get only the minimum discount.
_MAX_DISCOUNTED_COUNT = 5
# Discounted counts are fixed-point integers with this scale, so their sums are exact.
_DISCOUNT_SCALE = 1024
# Reserves probability mass for unseen words even when all of a context's counts are reliable.
_MIN_DISCOUNT = 1 / 16
# For corpora so small or regular that Good-Turing would increase a count or reduce it to zero.
_FALLBACK_DISCOUNT = 1 / 2

# Every pass reshuffles the lower-order n-grams, so more passes would save little disk space.
_MAX_PASSES = 6
_SHARDS_PER_PASS = 8

# An entry is the n-gram's ids, its count, and the float32 bits of its log10 backoff weight.
_SHARD_SCHEMA = pa.schema(
    {"order": pa.int32(), "shard": pa.int32(), "payload": pa.binary()}
)
# The sum of a shard's counts, followed by the number of n-grams that occur once, twice and so on.
_HISTOGRAM_FIELD = pa.field("histogram", pa.list_(pa.int64()))
# The pass that computes the backoff weights for the contexts in a chunk of a shard.
_PASS_FIELD = pa.field("turn", pa.int32())
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, add_one_score double, score double"
)


@dataclass(frozen=True)
class SmoothingParams:
    """Parameters for converting n-gram counts to probabilities.

    Attributes:
        tokens: The number of training tokens.
        types: The number of distinct training tokens.
        unknown: The log10 unigram probability of an unknown word.
        discounts: For each order, the discount for a count of 0, 1, 2 and so on, in units of
            1/1024. The last value also applies to all higher counts.
    """

    tokens: int
    types: int
    unknown: float
    discounts: list[list[int]]

    @property
    def orders(self) -> range:
        """The n-gram orders of the model."""
        return range(1, len(self.discounts) + 1)

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts, in units of 1/1024."""
        return counts * _DISCOUNT_SCALE - np.take(
            self.discounts[order - 1], counts, mode="clip"
        )


@dataclass(frozen=True)
class KatzModel:
    """A model's materialized tables, each split into ``shards``, and its smoothing parameters."""

    vocabulary: DataFrame
    ngrams: DataFrame
    shards: int
    smoothing: SmoothingParams

    def save(self, folder: str) -> None:
        """Write the model to a new folder so that other Spark applications can load it."""
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        self.ngrams.write.partitionBy("order").parquet(f"{folder}/ngrams")
        metadata = json.dumps({"shards": self.shards, **vars(self.smoothing)})
        Location(self.ngrams.sparkSession, f"{folder}/model.json").write_text(metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load a saved model from a folder."""
        metadata = json.loads(Location(spark, f"{folder}/model.json").read_text())
        ngrams = spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
            f"{folder}/ngrams"
        )
        num_shards = metadata.pop("shards")
        return cls(
            spark.read.parquet(f"{folder}/vocabulary"),
            ngrams,
            num_shards,
            SmoothingParams(**metadata),
        )

    def entries(self) -> DataFrame:
        """Return a row per n-gram with its word ``ids``, ``count`` and log10 ``backoff`` weight."""

        def unpack_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in (
                unpack_all(shard["payload"]) for shard in _iter_single_rows(batches)
            ):
                keys = entries[:-2]
                ids = to_list_array(
                    keys.T.ravel(), np.arange(keys.shape[1] + 1) * len(keys)
                )
                yield pa.record_batch(
                    {
                        "ids": ids,
                        "count": entries[-2],
                        "backoff": _bits_to_floats(entries[-1]),
                    }
                )

        return self.ngrams.mapInArrow(
            unpack_shards, "ids array<long>, count long, backoff float"
        )


def train_katz(
    docs: DataFrame,
    order: int = 3,
    min_count: int = 1,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> KatzModel:
    """Train a Katz backoff model by counting every document's n-grams up to ``order``.

    Tokens are the ASCII-lowercased words followed by one boundary token, so a null or empty text
    has one token. Duplicate rows are each counted. Every n-gram is stored, unless ``min_count`` is
    raised to prune the model: rarer n-grams of three or more words then only affect the discounts,
    and their probability mass goes to the backoff. ``shard_tokens`` and ``block_bytes`` bound
    per-task memory and do not affect the model.
    """
    with working_tables() as persist:
        model, _ = _train(
            _encode(docs, F.lit(True), shard_tokens, block_bytes), order, min_count
        )
        return replace(
            model, vocabulary=persist(model.vocabulary), ngrams=persist(model.ngrams)
        )


def score_documents(
    docs: DataFrame,
    model: KatzModel,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's log10 probability as ``score``, with ``n_tokens`` and ``n_known``.

    ``n_known`` counts in-vocabulary tokens, and ``add_one_score`` is a baseline from a unigram
    model with add-one smoothing. Every score is finite, even for null and empty texts. A model with
    no training tokens treats every word as unknown and scores 0.
    """
    num_shards = model.shards
    with working_tables() as persist:
        with working_tables() as persist_for_scoring:
            word_blocks = build_word_blocks(docs, F.lit(False), block_bytes)
            num_replicas = max(
                round(count_block_tokens(word_blocks) / (num_shards * shard_tokens)), 1
            )
            blocks = persist_for_scoring(
                encode_blocks(word_blocks, model.vocabulary, num_shards, num_replicas)
            )
        # Process one order at a time, so only its requests and shards are being shuffled.
        replies = []
        for order in model.smoothing.orders:
            ngrams = model.ngrams.where(F.col("order") == order)
            replies.append(
                store(
                    query_shards(
                        ngrams,
                        _build_lookup_requests(blocks, order, num_shards),
                        _look_up_ngrams,
                        num_replicas,
                    )
                )
            )
        return persist(
            _score_blocks(
                blocks, reduce(DataFrame.union, replies), num_shards, model.smoothing
            )
        )


def train_and_score(
    docs: DataFrame,
    train_filter: Column,
    order: int = 3,
    min_count: int = 1,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on documents matching ``train_filter``, score all documents and add ``train_tokens``.

    Equivalent to :func:`train_katz` followed by :func:`score_documents`, at half the cost: the
    corpus is read once, and the shards record which n-grams each block needs while counting.
    """
    is_max_order = F.col("order") == order
    with working_tables() as persist:
        corpus = _encode(docs, train_filter, shard_tokens, block_bytes)
        with working_tables() as persist_for_scoring:
            with working_tables() as persist_for_lookup:
                model, training_replies = _train(corpus, order, min_count)
                replies = persist_for_scoring(training_replies.where(is_max_order))
                positions = persist_for_lookup(training_replies.where(~is_max_order))
                contexts = persist_for_lookup(model.ngrams.where(~is_max_order))
            replies = replies.union(
                persist_for_scoring(
                    query_shards(contexts, positions, _look_up_by_position)
                )
            )
        scores = persist(
            _score_blocks(corpus.blocks, replies, model.shards, model.smoothing)
        )
    return scores.withColumn("train_tokens", F.lit(model.smoothing.tokens).cast("long"))


class _Corpus(NamedTuple):
    blocks: DataFrame
    vocabulary: DataFrame
    shards: int


def _encode(
    docs: DataFrame, train_filter: Column, shard_tokens: int, block_bytes: int
) -> _Corpus:
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    with working_tables() as persist:
        word_blocks = build_word_blocks(docs, train_filter, block_bytes)
        num_shards = max(
            ceil(count_block_tokens(word_blocks) / shard_tokens),
            min(word_blocks.count(), parallelism),
            1,
        )
        vocabulary, blocks = map(persist, build_vocabulary(word_blocks, num_shards))
    return _Corpus(blocks, vocabulary, num_shards)


def _train(corpus: _Corpus, order: int, min_count: int) -> tuple[KatzModel, DataFrame]:
    """Train the model and return it with the shards' replies to each block.

    Replies for the highest-order n-grams hold their counts. Lower orders get their backoff weights
    only later, so their replies hold positions in the shard for a subsequent lookup.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    num_shards = corpus.shards
    is_reply = F.col("sender").isNotNull()
    max_order_counts = store(_count(corpus, range(order, order + 1), order, min_count))
    with working_tables() as persist:
        lower_order_counts = store(_count(corpus, range(1, order), order, min_count))
        smoothing = _fit_good_turing(lower_order_counts.union(max_order_counts), order)
        counts = lower_order_counts.where(~is_reply).select(*_SHARD_SCHEMA.names)
        contexts = persist(_with_suffix_counts(counts, num_shards, smoothing))
        positions = persist(
            lower_order_counts.where(is_reply).select(*MESSAGE_ARROW_SCHEMA.names)
        )
    ngrams = _with_backoffs(
        contexts, max_order_counts.where(~is_reply), num_shards, smoothing
    )
    replies = positions.union(
        max_order_counts.where(is_reply).select(*MESSAGE_ARROW_SCHEMA.names)
    )
    return KatzModel(corpus.vocabulary, ngrams, num_shards, smoothing), replies


class _Block:
    """One unpacked output row of :func:`~rollcall.llm.vocabulary.encode_blocks`."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.learnt = np.repeat(np.array(row["learnt"][0].values), self.lengths)
        (self._ids,) = unpack_all(row["ids"])
        self._tokens = unpack_all(row["tokens"])[0].astype(np.int32)

    def ngrams(self, orders: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each order's distinct n-grams and the index of the n-gram ending at each token.

        Orders and indices start at 1. The index is 0 where the n-gram would begin with an unknown
        word or before its document, which starts with the previous document's boundary token.
        """
        keys = self._ids[None, 1:]
        ngram_indices = self._tokens
        yield keys, ngram_indices
        for order in orders[1:]:
            contexts = np.roll(ngram_indices, 1).astype(np.int64, copy=False)
            if order > 2:
                contexts[lengths_to_offsets(self.lengths)[:-1]] = 0
            codes = (contexts * len(self._ids) + self._tokens) * (contexts > 0)
            unique_positions, ngram_indices = factorize(np.append(codes, 0))
            unique_positions = unique_positions[1:]
            ngram_indices = ngram_indices[:-1]
            prefixes = keys.take(contexts[unique_positions] - 1, axis=1)
            keys = np.vstack([prefixes, self._ids[self._tokens[unique_positions]]])
            yield keys, ngram_indices


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def _bits_to_floats(bits: np.ndarray) -> np.ndarray:
    return bits.astype(np.uint32).view(np.float32)


def _num_passes(num_shards: int) -> int:
    return min(ceil(num_shards / _SHARDS_PER_PASS), _MAX_PASSES)


def _pack_by_pass(entries: np.ndarray, num_shards: int) -> list[bytes]:
    """Pack one payload per pass, holding the entries whose contexts are in that pass's shards."""
    contexts = entries[:-3]
    if not len(contexts):
        return pack(entries)
    pass_ids = Routing.of(contexts, num_shards).targets % _num_passes(num_shards)
    sort_indices = np.argsort(pass_ids, kind="stable")
    offsets = lengths_to_offsets(
        np.bincount(pass_ids, minlength=_num_passes(num_shards))
    )
    return pack((field[sort_indices] for field in entries), offsets)


def _count(corpus: _Corpus, orders: range, max_order: int, min_count: int) -> DataFrame:
    """Count n-grams of ``orders``, returning shards with histograms and a reply for each sender."""
    num_shards = corpus.shards

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(_Block, _iter_single_rows(batches)):
            for keys, ngram_indices in block.ngrams(range(1, orders.stop)):
                if len(keys) in orders:
                    counts = np.bincount(
                        ngram_indices[block.learnt], minlength=keys.shape[1] + 1
                    )
                    yield partition_by_shard(block.number, keys, num_shards, counts[1:])

    def aggregate_counts(messages: pa.Table) -> pa.Table:
        partial_counts, offsets = unpack(messages["payload"])
        keys, key_indices = distinct_keys(partial_counts[:-1])
        counts = np.zeros(keys.shape[1], np.int64)
        np.add.at(counts, key_indices, partial_counts[-1])
        is_stored = counts >= (min_count if len(keys) > 2 else 1)
        entries = np.vstack([keys, counts, 0 * counts]).compress(is_stored, axis=1)
        if len(keys) == max_order:
            chunks = _pack_by_pass(entries, num_shards)
            replies = [(counts * is_stored)[key_indices], 0 * key_indices]
        else:
            chunks = pack(entries)
            replies = [np.cumsum(is_stored)[key_indices], is_stored[key_indices]]
        overflow_bin = _MAX_DISCOUNTED_COUNT + 2
        histogram = np.bincount(
            np.minimum(counts, overflow_bin), minlength=overflow_bin + 1
        )
        histogram[0] = counts.sum()
        rows = build_shard_and_replies(messages, chunks, pack(replies, offsets))
        histograms = pa.array(
            [histogram] + [None] * (len(rows) - 1), _HISTOGRAM_FIELD.type
        )
        pass_ids = pa.array(
            [*range(len(chunks))] + [None] * len(messages), _PASS_FIELD.type
        )
        return rows.append_column(_HISTOGRAM_FIELD, histograms).append_column(
            _PASS_FIELD, pass_ids
        )

    by_shard = corpus.blocks.mapInArrow(count_blocks, MESSAGE_SPARK_SCHEMA).groupBy(
        "order", "shard"
    )
    schema = from_arrow_schema(
        MESSAGE_ARROW_SCHEMA.append(_HISTOGRAM_FIELD).append(_PASS_FIELD)
    )
    return by_shard.applyInArrow(aggregate_counts, schema)


def _fit_good_turing(counts: DataFrame, order: int) -> SmoothingParams:
    histograms = np.zeros((order, _MAX_DISCOUNTED_COUNT + 3), np.int64)
    bins = (
        counts.select("order", F.posexplode("histogram"))
        .groupBy("order", "pos")
        .sum("col")
    )
    for ngram_order, bin_index, total in bins.collect():
        histograms[ngram_order - 1, bin_index] = total
    discounts = [
        _compute_katz_discounts(histogram.tolist()) for histogram in histograms
    ]
    num_tokens = int(histograms[0, 0])
    num_types = int(histograms[0, 1:].sum())
    total_discount = int(np.dot(histograms[0], discounts[0]))
    unknown_log_prob = (
        log10(total_discount / (num_tokens * _DISCOUNT_SCALE)) if num_tokens else 0.0
    )
    return SmoothingParams(num_tokens, num_types, unknown_log_prob, discounts)


def _compute_katz_discounts(histogram: list[int]) -> list[int]:
    """Compute Katz discounts, which deduct mass equal to the singletons' from small counts only."""
    min_reliable_count = _MAX_DISCOUNTED_COUNT + 1
    correction = (
        min_reliable_count * histogram[min_reliable_count] / histogram[1]
        if histogram[1]
        else 1
    )
    discounts = [0.0] + [_MIN_DISCOUNT] * (len(histogram) - 1)
    for count in range(1, min_reliable_count):
        discounts[count] = _FALLBACK_DISCOUNT
        if histogram[count] and correction < 1:
            good_turing = (count + 1) * histogram[count + 1] / histogram[count]
            discount = (count - good_turing) / (1 - correction)
            if 0 < discount < count:
                discounts[count] = max(discount, _MIN_DISCOUNT)
    return [int(discount * _DISCOUNT_SCALE) for discount in discounts]


def _look_up_ngrams(shard: pa.Table, requests: pa.Table) -> list[bytes]:
    """Look up the count and backoff weight of each requested n-gram."""
    keys, offsets = unpack(requests["payload"])
    entries = (
        unpack_all(shard["payload"])
        if len(shard)
        else np.zeros((len(keys) + 2, 0), np.int64)
    )
    return pack(look_up_values(keys, entries), offsets)


def _look_up_by_position(shard: pa.Table, receipts: pa.Table) -> list[bytes]:
    """Like :func:`_look_up_ngrams`, but using the 1-based shard positions in ``receipts``."""
    (positions, is_stored), offsets = unpack(receipts["payload"])
    values = unpack_all(shard["payload"])[-2:]
    return pack(
        (np.append(0, field)[positions * is_stored] for field in values), offsets
    )


def _cogroup_with_suffixes(
    ngrams: DataFrame, lower_order_ngrams: DataFrame, num_shards: int
) -> PandasCogroupedOps:
    """Cogroup each shard of ``ngrams`` with its suffix counts from ``lower_order_ngrams``.

    A suffix is the n-gram without its first word.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_single_rows(batches):
            suffixes, _ = distinct_keys(unpack_all(shard["payload"])[1:-2])
            yield partition_by_shard(shard["shard"][0].as_py(), suffixes, num_shards)

    order = F.col("order")
    requests = ngrams.where(order > 1).mapInArrow(build_requests, MESSAGE_SPARK_SCHEMA)
    replies = query_shards(lower_order_ngrams, requests, _look_up_counts)
    group_keys = {
        "asking_order": order + 1,
        "asking_shard": F.col("sender").cast("int"),
    }
    return ngrams.groupBy("order", "shard").cogroup(
        replies.withColumns(group_keys).groupBy(*group_keys)
    )


def _look_up_counts(shard: pa.Table, requests: pa.Table) -> list[bytes]:
    keys, offsets = unpack(requests["payload"])
    return pack(look_up_values(keys, unpack_all(shard["payload"])[:-1]), offsets)


def _fill_suffix_counts(
    shard: pa.Table, replies: pa.Table, num_shards: int, smoothing: SmoothingParams
) -> np.ndarray:
    """Return a shard's entries with the last field set to the count of each n-gram's suffix."""
    entries = unpack_all(shard["payload"])
    entries[-1] = smoothing.tokens
    if len(replies):
        suffixes, suffix_indices = distinct_keys(entries[1:-2])
        entries[-1] = Routing.of(suffixes, num_shards).gather(replies)[0][
            suffix_indices
        ]
    return entries


def _with_suffix_counts(
    counts: DataFrame, num_shards: int, smoothing: SmoothingParams
) -> DataFrame:
    """Apply :func:`_fill_suffix_counts` to every shard of the lower-order n-grams."""

    def fill_shard(shard: pa.Table, replies: pa.Table) -> pa.Table:
        entries = _fill_suffix_counts(shard, replies, num_shards, smoothing)
        return pa.table(
            [shard["order"], shard["shard"], pack(entries)], schema=_SHARD_SCHEMA
        )

    suffixes = counts.where(F.col("order") < smoothing.orders[-1] - 1)
    return _cogroup_with_suffixes(counts, suffixes, num_shards).applyInArrow(
        fill_shard, from_arrow_schema(_SHARD_SCHEMA)
    )


def _with_backoffs(
    contexts: DataFrame,
    max_order_ngrams: DataFrame,
    num_shards: int,
    smoothing: SmoothingParams,
) -> DataFrame:
    """Compute the backoff weight of each context.

    The weight is the probability mass left for unseen words, divided by the mass that the context's
    suffix assigns to those words. ``max_order_ngrams`` are never contexts, so they are included in
    the result unchanged.
    """

    def build_context_masses(
        shard: pa.Table | pa.RecordBatch, entries: np.ndarray
    ) -> pa.RecordBatch:
        *context, _, count, suffix_count = entries
        seen_mass = smoothing.discounted(len(context) + 1, count)
        suffix_seen_mass = smoothing.discounted(len(context), suffix_count)
        masses = sum_by_key(
            np.stack([*context, seen_mass, suffix_seen_mass]), len(context)
        )
        return partition_by_shard(
            shard["shard"][0].as_py(), masses[:-2], num_shards, *masses[-2:]
        )

    def emit_lower_order_masses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_single_rows(batches):
            yield build_context_masses(shard, unpack_all(shard["payload"]))

    def emit_max_order_masses(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        entries = _fill_suffix_counts(chunk, replies, num_shards, smoothing)
        return pa.Table.from_batches([build_context_masses(chunk, entries)])

    def compute_shard_backoffs(shard: pa.Table, messages: pa.Table) -> pa.Table:
        entries = unpack_all(shard["payload"])
        keys, seen_mass = entries[:-2], 0
        if len(messages):
            seen_mass = look_up_values(
                keys, sum_by_key(unpack_all(messages["payload"]), len(keys))
            )
        total_mass = entries[-2:] * _DISCOUNT_SCALE
        unseen_mass, suffix_unseen_mass = (total_mass - seen_mass) / total_mass
        entries[-1] = (
            np.log10(unseen_mass / suffix_unseen_mass)
            .astype(np.float32)
            .view(np.uint32)
        )
        return pa.table(
            [shard["order"], shard["shard"], pack(entries)], schema=_SHARD_SCHEMA
        )

    def compute_backoffs(ngrams: DataFrame, masses: DataFrame) -> DataFrame:
        cogrouped = ngrams.groupBy("order", "shard").cogroup(
            masses.groupBy("order", "shard")
        )
        return store(
            cogrouped.applyInArrow(
                compute_shard_backoffs, from_arrow_schema(_SHARD_SCHEMA)
            )
        )

    order = F.col("order")
    max_context_order = smoothing.orders[-1] - 1
    num_passes = _num_passes(num_shards)
    masses = contexts.where(order > 1).mapInArrow(
        emit_lower_order_masses, MESSAGE_SPARK_SCHEMA
    )
    tables = [
        max_order_ngrams.select(*_SHARD_SCHEMA.names),
        compute_backoffs(contexts.where(order < max_context_order), masses),
    ]
    longest_contexts = contexts.where(order == max_context_order)
    for pass_id in range(num_passes if max_context_order else 0):
        chunks = max_order_ngrams.where(F.col("turn") == pass_id).select(
            *_SHARD_SCHEMA.names
        )
        masses = _cogroup_with_suffixes(
            chunks, longest_contexts, num_shards
        ).applyInArrow(emit_max_order_masses, MESSAGE_SPARK_SCHEMA)
        tables.append(
            compute_backoffs(
                longest_contexts.where(F.col("shard") % num_passes == pass_id), masses
            )
        )
    return reduce(DataFrame.union, tables)


def _build_lookup_requests(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(_Block, _iter_single_rows(batches)):
            *_, (keys, _) = block.ngrams(range(1, order + 1))
            yield partition_by_shard(block.number, keys, num_shards)

    return blocks.mapInArrow(build_requests, MESSAGE_SPARK_SCHEMA)


def _score_blocks(
    blocks: DataFrame, replies: DataFrame, num_shards: int, smoothing: SmoothingParams
) -> DataFrame:
    def score_group(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        return _score_block(_Block(block), block_replies, num_shards, smoothing)

    cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("sender"))
    return cogrouped.applyInArrow(score_group, _SCORE_SCHEMA)


def _score_block(
    block: _Block, replies: pa.Table, num_shards: int, smoothing: SmoothingParams
) -> pa.Table:
    counts, backoffs = {}, {}
    for order, (keys, ngram_indices) in enumerate(
        block.ngrams(smoothing.orders), start=1
    ):
        order_replies = replies.filter(pc.equal(replies["order"], order))
        values = (
            Routing.of(keys, num_shards).gather(order_replies)
            if keys.size
            else np.zeros((2, 0), int)
        )
        counts[order] = np.append(0, values[0])[ngram_indices]
        backoffs[order] = _bits_to_floats(np.append(0, values[1]))[ngram_indices]

    def compute_log_probs(order: int) -> np.ndarray:
        """Return each token's log10 probability given the preceding ``order - 1`` tokens."""
        if order == 1:
            context_counts = np.broadcast_to(smoothing.tokens, len(counts[1]))
            scores = np.full(len(counts[1]), smoothing.unknown)
        else:
            context_counts = np.roll(counts[order - 1], 1)
            scores = np.roll(backoffs[order - 1], 1) + compute_log_probs(order - 1)
        seen_indices = np.flatnonzero(counts[order])
        discounted_counts = smoothing.discounted(order, counts[order][seen_indices])
        scores[seen_indices] = np.log10(
            discounted_counts / (context_counts[seen_indices] * _DISCOUNT_SCALE)
        )
        return scores

    offsets = lengths_to_offsets(block.lengths)
    add_one_scores = np.log10(
        (counts[1] + 1) / (smoothing.tokens + smoothing.types + 1)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": block.lengths,
            "n_known": segment_sums(counts[1] > 0, offsets),
            "add_one_score": segment_sums(add_one_scores, offsets, np.float64),
            "score": segment_sums(
                compute_log_probs(smoothing.orders[-1]), offsets, np.float64
            ),
        }
    )
