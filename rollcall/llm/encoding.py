"""Encode texts as token IDs with the ``tokenizers`` library."""

import json
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from rollcall.llm.arrays import list_offsets, to_list_array
from rollcall.llm.pieces import (
    StringCache,
    added_tokens_are_split_safe,
    cut,
    load_tokenizer,
)
from rollcall.llm.texts import TextBatch

# Config that identifies tokenizers which lowercase text, split it into words and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_WORDS_PER_CALL = 64


def id_type(tokenizer_json: str, end_id: int) -> str:
    """Return the narrowest little-endian NumPy dtype (16 or 32 bits) that fits all token IDs."""
    return (
        "<u2"
        if max(end_id, *load_tokenizer(tokenizer_json).get_vocab().values()) < 2**16
        else "<u4"
    )


class Encoder:
    """Encode each text as token IDs followed by ``end_id``, adding no other special tokens.

    If the tokenizer is known to encode words independently, each distinct word is encoded once and
    cached. Otherwise, whole texts are encoded. Both paths produce the same IDs.
    """

    def __init__(self, tokenizer_json: str, end_id: int, dtype: str) -> None:
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._end_id = end_id
        self._dtype = dtype
        self._memo = None
        if suffix := _word_end_suffix(json.loads(tokenizer_json)):
            ids = [
                i
                for token, i in self._tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
            self._word_ends = np.array(ids)
            # Lowercase ASCII is already normalized, so it only needs the BPE merges.
            self._merges_only = Tokenizer(self._tokenizer.model)
            self._merges_only.pre_tokenizer = WhitespaceSplit()
            self._memo = StringCache(self._encode_words)

    def __call__(self, texts: TextBatch) -> list[np.ndarray]:
        if self._memo:
            pieces, piece_offsets = cut(texts)
            dict_array = pc.dictionary_encode(pieces)
            words = pc.ascii_trim_whitespace(dict_array.dictionary)
            # Lowercase only ASCII-letter words here, so special tokens and accents are unaffected.
            words = pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)
            encoded = self._memo(words).take(dict_array.indices)
            end_offsets = list_offsets(encoded)[piece_offsets[1:]]
        else:
            encoded = self._encode(self._tokenizer, texts.strings)
            end_offsets = list_offsets(encoded)[1:]
        ids = np.insert(encoded.flatten().to_numpy(), end_offsets, self._end_id)
        return np.split(ids, (end_offsets + np.arange(1, len(end_offsets) + 1))[:-1])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ascii_alpha = np.array(pc.ascii_is_alpha(words))
        alpha = np.array(pc.utf8_is_alpha(words))
        indices = [
            np.flatnonzero(mask) for mask in (ascii_alpha, alpha & ~ascii_alpha, ~alpha)
        ]
        encoded = [
            self._encode_runs(self._merges_only, words.take(indices[0])),
            self._encode_runs(self._tokenizer, words.take(indices[1])),
            self._encode(self._tokenizer, words.take(indices[2])),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(indices), kind="stable")
        )

    def _encode_runs(self, tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words in batches, then split the IDs at end-of-word tokens."""
        batches = to_list_array(
            words, [*range(0, len(words), _WORDS_PER_CALL), len(words)]
        )
        ids = self._encode(tokenizer, pc.binary_join(batches, " ")).flatten()
        end_offsets = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        # Each word yields at least one end-of-word token. Extra ones mean the tokenizer and Arrow
        # disagree on which characters are letters, so fall back to encoding each word separately.
        if len(end_offsets) != len(words):
            return self._encode(tokenizer, words)
        return to_list_array(ids, np.append(0, end_offsets))

    def _encode(self, tokenizer: Tokenizer, strings: pa.Array) -> pa.ListArray:
        encode = partial(tokenizer.encode, add_special_tokens=False)
        ids = [np.array(encode(text).ids, self._dtype) for text in strings.to_pylist()]
        return pa.array(ids, pa.list_(pa.from_numpy_dtype(self._dtype)))


def _word_end_suffix(config: dict) -> str | None:
    """Return the end-of-word suffix if the tokenizer encodes words independently, else None."""
    encodes_by_word = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and added_tokens_are_split_safe(config)
    )
    return config["model"].get("end_of_word_suffix") if encodes_by_word else None
