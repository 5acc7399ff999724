"""Split texts into pieces that a tokenizer encodes independently, and cache their encodings.

Words repeat so often that caching saves about 90% of the tokenizer's work.
"""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollcall.llm.arrays import byte_lookup_table, string_hashes
from rollcall.llm.texts import TextBatch

# Use larger slices than usual, since each slice requires a pass over the cache.
CACHE_SLICE_BYTES = 2**22

_HASH_BITS = 22
_LETTER, _CLOSER, _BREAK, _IN_WIDE_SPACE = range(1, 5)
_BYTE_CLASSES = bytes(
    (
        _LETTER * byte_lookup_table(string.ascii_letters.encode())
        + _CLOSER * byte_lookup_table(b".,;:!?#*$%&")
        + _BREAK * byte_lookup_table(b" \n")
        # The second-to-last UTF-8 byte of every non-ASCII whitespace character.
        + _IN_WIDE_SPACE * byte_lookup_table(b"\xc2\x80\x81\x9a\xa0")
    ).tolist()
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from a JSON string, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cut(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces and return the pieces with their per-text offsets.

    Splits occur before a space or newline that follows non-whitespace, and between an ASCII letter
    and closing punctuation. Split patterns that separate runs of letters, digits and other symbols
    always start a new pre-token at these positions.
    """
    data = texts.bytes
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    prev_class, next_class = classes[:-1], classes[1:]
    is_non_space = data > ord(" ")
    is_non_space[1:] &= (data[1:] < 0x80) | (prev_class != _IN_WIDE_SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & (next_class == _BREAK) | (
        prev_class == _LETTER
    ) & (next_class == _CLOSER)
    is_boundary[texts.byte_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(offsets, texts.byte_offsets)


def added_tokens_are_split_safe(config: dict) -> bool:
    """Return whether every added token is a single piece that matches regardless of context."""
    tokens = config["added_tokens"]
    pieces, _ = cut(
        TextBatch(pa.array([token["content"] for token in tokens], pa.string()))
    )
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return len(pieces) == len(tokens) and not any(
        token[o] for token in tokens for o in options
    )


class StringCache:
    """Memoizes a function over Arrow string arrays, computing only the cache misses.

    Each hash slot points to one cached key, which is compared with the input to detect collisions.
    When the cache exceeds ``capacity``, it keeps only the oldest ``capacity // 2`` entries, which
    tend to include the most frequent strings.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 1_000_000
    ) -> None:
        self._compute, self._capacity = compute, capacity
        # Entry 0 is a null sentinel that every hash slot initially points to.
        self._keys = pa.nulls(1, pa.string())
        self._values = pa.nulls(1, compute(self._keys[:0]).type)
        self._entry_by_hash = np.zeros(2**_HASH_BITS, np.int32)

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(strings)
        hashes = (string_hashes(encoded.dictionary) >> (64 - _HASH_BITS)).view(np.int64)
        entries = self._entry_by_hash[hashes]
        is_miss = pc.not_equal(self._keys.take(entries), encoded.dictionary).fill_null(
            True
        )
        miss_idx = np.flatnonzero(is_miss)
        is_empty_slot = entries == 0
        entries[miss_idx] = len(self._keys) + np.arange(len(miss_idx))
        self._entry_by_hash[hashes[is_empty_slot]] = entries[is_empty_slot]

        new_keys = encoded.dictionary.take(miss_idx)
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._values = values = pa.concat_arrays(
            [self._values, self._compute(new_keys)]
        )
        if len(values) > self._capacity + 1:
            num_retained = self._capacity // 2 + 1
            self._keys, self._values = self._keys[:num_retained], values[:num_retained]
            self._entry_by_hash[self._entry_by_hash >= num_retained] = 0
        return values.take(entries).take(encoded.indices)
