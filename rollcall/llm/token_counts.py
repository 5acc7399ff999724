"""Compute exact token counts per document, running BPE merges only where needed.

Before the corpus is read, each vocabulary string is encoded on its own to find those that encode to
a single token. A pre-token matching one of these counts as 1 by lookup, and only the rest go
through BPE. The job is a single pass with no shuffle.
"""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rollcall.llm.arrays import segment_sums
from rollcall.llm.pieces import (
    CACHE_SLICE_BYTES,
    StringCache,
    added_tokens_are_split_safe,
    cut,
    load_tokenizer,
)
from rollcall.llm.texts import Columns, TextBatch, prepare_documents, make_text_udf

_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(["n_bytes", "n_tokens", "n_whole_tokens"], pa.int64())
)


def find_whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that BPE encodes to exactly their own token id.

    Being in the vocabulary is not enough: an earlier merge can block the merges that form a string.
    """
    bpe_encode = tokenizer.model.tokenize
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(
        s for s, id_ in vocabulary.items() if [t.id for t in bpe_encode(s)] == [id_]
    )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each document's ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` (counted by lookup).

    Counts match the ``tokenizers`` library without BOS or EOS tokens. A special token appearing in
    the text counts as one token, and null or empty texts have zero. ``tokenizer_file`` is only read
    on the driver and must define a byte-level BPE tokenizer without a normaliser.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(tokenizer_json)):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    whole_tokens = find_whole_tokens(load_tokenizer(tokenizer_json))
    counter = _CachedTokenCounter(
        docs.sparkSession.sparkContext.broadcast((tokenizer_json, whole_tokens))
    )
    counts = make_text_udf(counter, _COUNTS_SCHEMA, CACHE_SLICE_BYTES)("text").alias(
        "counts"
    )
    return prepare_documents(docs).select("doc_id", counts).select("doc_id", "counts.*")


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and added_tokens_are_split_safe(config)
    )


class _CachedTokenCounter:
    """Counts tokens within one task, caching the counts for each text piece."""

    def __init__(self, tokenizer_broadcast: Broadcast) -> None:
        self._shared = tokenizer_broadcast

    def __call__(self, texts: TextBatch) -> Columns:
        pieces, offsets = cut(texts)
        n_whole, n_merged = (
            segment_sums(field.to_numpy(), offsets)
            for field in self._memo(pieces).flatten()
        )
        n_bytes = np.diff(texts.byte_offsets)
        return {
            "n_bytes": n_bytes,
            "n_tokens": n_whole + n_merged,
            "n_whole_tokens": n_whole,
        }

    @cached_property
    def _memo(self) -> StringCache:
        tokenizer_json, whole_tokens = self._shared.value
        tokenizer = load_tokenizer(tokenizer_json)
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        bpe_encode = tokenizer.model.tokenize
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        added_patterns = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        split_on_added_tokens = re.compile("|".join(added_patterns) or "(?!)").split

        def count_piece_tokens(piece: str) -> tuple[int, int]:
            segments = split_on_added_tokens(piece)
            n_whole, n_merged = len(segments) - 1, 0
            for segment in segments:
                for pre_token, _ in pre_tokenize(segment):
                    if pre_token in whole_tokens:
                        n_whole += 1
                    else:
                        n_merged += len(bpe_encode(pre_token))
            return n_whole, n_merged

        counts_type = pa.struct({"whole": pa.int32(), "merged": pa.int32()})
        return StringCache(
            lambda pieces: pa.array(
                map(count_piece_tokens, pieces.to_pylist()), counts_type
            )
        )
