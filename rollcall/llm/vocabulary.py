"""Number the words of a corpus, and rewrite blocks of documents in those numbers.

The vocabulary is a sharded table, never broadcast. A shard lists its words by falling frequency,
and a word's id follows from its shard and place. Frequent words thus get small ids, which compress
well.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.llm.arrays import groups, list_offsets, lists, string_hashes
from rollcall.llm.frames import store
from rollcall.llm.shards import (
    MESSAGE_TYPE,
    MESSAGES,
    Routing,
    ask,
    pack,
    shard_and_replies,
    unpack_all,
)
from rollcall.llm.texts import Texts, id_and_text, text_slices

# The id of words that are not in the vocabulary.
UNKNOWN = 0
# The token that ends each document and precedes its first word. No word can be white space.
BOUNDARY = "\n"

BLOCK_BYTES = 4 * 2**20

# Messages about words carry this in place of an n-gram order.
_WORDS = 0

_DOCUMENTS = {
    "doc_ids": pa.list_(pa.int64()),
    "lengths": pa.list_(pa.int64()),
    "learnt": pa.list_(pa.bool_()),
    "tokens": pa.binary(),
}
_WORD_BLOCKS = pa.schema({**_DOCUMENTS, "words": pa.string(), "n_tokens": pa.int64()})
_ID_BLOCKS = pa.schema({"block": pa.int64(), **_DOCUMENTS, "ids": pa.binary()})


def word_blocks(docs: DataFrame, learn_from: Column, block_bytes: int) -> DataFrame:
    """A stored table with a row per ``block`` of documents, lower-cased from A to Z.

    ``tokens`` are positions in the block's distinct ``words``, which are joined by spaces.
    ``learnt`` says which of its documents meet the condition ``learn_from``.
    """
    split = partial(_word_blocks, block_bytes=block_bytes)
    rows = id_and_text(docs, learn_from.eqNullSafe(True).alias("learnt"))
    blocks = rows.mapInArrow(split, from_arrow_schema(_WORD_BLOCKS))
    return store(blocks.withColumn("block", F.monotonically_increasing_id()))


def token_total(blocks: DataFrame) -> int:
    """The number of words and boundaries in :func:`word_blocks`."""
    return blocks.agg(F.sum("n_tokens")).first()[0] or 0


def number_words(blocks: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """The vocabulary of some blocks, and those blocks as :func:`id_blocks` gives them."""

    def number(messages: pa.Table) -> pa.Table:
        asked = _split(messages["words"])
        words = pc.dictionary_encode(asked.flatten())
        uses = words.indices.to_numpy()
        by_count = np.argsort(-np.bincount(uses, unpack_all(messages["payload"])[0]))
        ids = _ids(np.argsort(by_count)[uses], messages, shards)
        listed = _joined(words.dictionary.take(by_count)).cast(pa.binary())[0].as_py()
        return shard_and_replies(messages, [listed], pack([ids], list_offsets(asked)))

    by_shard = _word_messages(blocks, shards).groupBy("shard")
    numbered = store(by_shard.applyInArrow(number, MESSAGE_TYPE))
    vocabulary = numbered.where("sender IS NULL").drop("sender")
    return vocabulary, _rewritten(blocks, numbered.where("sender IS NOT NULL"), shards)


def id_blocks(
    blocks: DataFrame, vocabulary: DataFrame, shards: int, replicas: int
) -> DataFrame:
    """The blocks with ascending ``ids`` in place of their words. The first is always unknown."""

    def answer(shard: pa.Table, requests: pa.Table) -> list[bytes]:
        asked = _split(requests["words"])
        listed = _split(shard["payload"].cast(pa.string()))
        places = pc.index_in(asked.flatten(), listed.flatten()).fill_null(-1).to_numpy()
        ids = np.where(places < 0, UNKNOWN, _ids(places, requests, shards))
        return pack([ids], list_offsets(asked))

    requests = _word_messages(blocks, shards).drop("payload")
    return _rewritten(blocks, ask(vocabulary, requests, answer, replicas), shards)


def _ids(places: np.ndarray, messages: pa.Table, shards: int) -> np.ndarray:
    return places.astype(np.int64) * shards + messages["shard"][0].as_py() + 1


def _rewritten(blocks: DataFrame, answers: DataFrame, shards: int) -> DataFrame:
    def rewrite(block: pa.Table, answered: pa.Table) -> pa.Table:
        words = _split(block["words"]).flatten()
        found = np.append(
            Routing(string_hashes(words), shards).gather(answered), UNKNOWN
        )
        examples, places = groups(found)
        tokens = pack(places[unpack_all(block["tokens"])])
        ids = pack([found[examples]])
        columns = [
            *block.select(["block", "doc_ids", "lengths", "learnt"]).columns,
            tokens,
            ids,
        ]
        return pa.table(columns, schema=_ID_BLOCKS)

    together = blocks.groupBy("block").cogroup(answers.groupBy("sender"))
    return together.applyInArrow(rewrite, from_arrow_schema(_ID_BLOCKS))


def _word_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for rows, _ in text_slices(batches, block_bytes):
        texts = Texts(pc.ascii_lower(rows["text"]))
        words = pc.dictionary_encode(texts.words)
        distinct = pa.concat_arrays([words.dictionary, pa.array([BOUNDARY])])
        tokens = np.insert(
            words.indices.to_numpy(), texts.word_offsets[1:], len(distinct) - 1
        )
        columns = [
            lists(rows["doc_id"], [0, len(rows)]),
            [np.diff(texts.word_offsets) + 1],
            lists(rows["learnt"], [0, len(rows)]),
            pack([tokens]),
            _joined(distinct),
            [len(tokens)],
        ]
        yield pa.record_batch(columns, _WORD_BLOCKS)


def _joined(words: pa.Array) -> pa.Array:
    return pc.binary_join(lists(words, [0, len(words)]), " ")


def _split(joined: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    return pc.split_pattern(pa.chunked_array(joined).combine_chunks(), " ")


def _word_messages(blocks: DataFrame, shards: int) -> DataFrame:
    """For each block and shard, its ``words`` there and, as payload, how often it uses them."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            words = _split(block["words"]).flatten()
            routing = Routing(string_hashes(words), shards)
            counts = routing.split(np.bincount(unpack_all(block["tokens"])[0])[None])
            joined = pc.binary_join(
                lists(words.take(routing.positions), routing.offsets), " "
            )
            messages = routing.messages(_WORDS, block["block"][0].as_py(), counts)
            yield messages.append_column("words", joined)

    schema = from_arrow_schema(MESSAGES.append(pa.field("words", pa.string())))
    return blocks.select("block", "words", "tokens").mapInArrow(deal, schema)
