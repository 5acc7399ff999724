"""Per-text style and repetition statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.arrays import (
    byte_lookup_table,
    combine_hashes,
    factorize,
    list_offsets,
    segment_ids,
    string_bytes,
    segment_sums,
    window_hashes,
    window_starts,
)
from rollcall.llm.texts import TextBatch

REPEAT_WINDOW = 3

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")
_CAPITALS = byte_lookup_table(string.ascii_uppercase.encode())
_DIGITS = byte_lookup_table(string.digits.encode())
_PUNCTUATION = byte_lookup_table(string.punctuation.encode())
_EXCLAMATIONS = byte_lookup_table(b"!?")


def compute_basic_counts(texts: TextBatch) -> dict[str, np.ndarray]:
    """Count words, word code points, symbols, non-blank and duplicate lines, and repeated words."""
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": np.diff(texts.word_offsets),
        "word_chars": segment_sums(
            pc.utf8_length(texts.words).to_numpy(), texts.word_offsets
        ),
        "n_symbols": _count_bytes(texts, _SYMBOLS),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(texts),
    }


def style_features(texts: TextBatch) -> dict[str, np.ndarray]:
    """Compute language-agnostic style features. All are 0 for a text without words."""
    counts = compute_basic_counts(texts)
    n_words, n_chars, n_lines = (
        np.maximum(counts[n], 1) for n in ("n_words", "word_chars", "n_lines")
    )
    text_ids = texts.word_owners
    unique_indices, word_ids = factorize(
        combine_hashes(texts.word_hashes, text_ids.astype(np.uint64))
    )
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_ids[unique_indices], np.bincount(word_ids))
    data, offsets = string_bytes(texts.words)
    first_bytes = data[offsets[:-1]]
    last_bytes = data[offsets[1:] - 1]

    def word_share(matched_text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(matched_text_ids, minlength=len(texts)) / n_words

    return {
        "log_words": np.log1p(counts["n_words"]),
        "word_length": counts["word_chars"] / n_words,
        "words_per_line": counts["n_words"] / n_lines,
        "symbol_share": counts["n_symbols"] / n_chars,
        "capital_share": _count_bytes(texts, _CAPITALS) / n_chars,
        "digit_share": _count_bytes(texts, _DIGITS) / n_chars,
        "punctuation_share": _count_bytes(texts, _PUNCTUATION) / n_chars,
        "exclamation_share": _count_bytes(texts, _EXCLAMATIONS) / n_chars,
        "full_stop_share": word_share(text_ids[last_bytes == ord(".")]),
        "non_word_share": word_share(
            text_ids[_PUNCTUATION[first_bytes] & _PUNCTUATION[last_bytes]]
        ),
        "distinct_word_share": word_share(text_ids[unique_indices]),
        "top_word_share": top_word_counts / n_words,
        "doubled_word_share": word_share(text_ids[1:][word_ids[1:] == word_ids[:-1]]),
        "repeat_word_share": counts["n_repeat_words"] / n_words,
        "dup_line_share": counts["n_dup_lines"] / n_lines,
    }


def style_schema() -> pa.Schema:
    """Return the Arrow schema of the :func:`style_features` output."""
    return pa.record_batch(style_features(TextBatch(pa.array([""])))).schema


def _count_bytes(texts: TextBatch, lookup_table: np.ndarray) -> np.ndarray:
    return np.diff(
        np.searchsorted(np.flatnonzero(lookup_table[texts.bytes]), texts.byte_offsets)
    )


def _count_lines(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    line_lists = pc.split_pattern(texts.strings, "\n")
    lines = line_lists.flatten()
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines), "").to_numpy(
        zero_copy_only=False
    )
    text_ids = segment_ids(list_offsets(line_lists))[has_word]
    line_ids = pc.dictionary_encode(lines).indices.to_numpy()[has_word]
    unique_indices, _ = factorize(text_ids * len(lines) + line_ids)
    return (
        np.bincount(text_ids, minlength=len(texts)),
        np.bincount(text_ids[unique_indices], minlength=len(texts)),
    )


def _count_repeated_words(texts: TextBatch) -> np.ndarray:
    """Count the words covered by an n-gram that occurs more than once in the same text."""
    starts = window_starts(texts.word_offsets, REPEAT_WINDOW)
    ngram_hashes = window_hashes(texts.word_hashes, REPEAT_WINDOW)[starts]
    _, ngram_ids = factorize(
        combine_hashes(ngram_hashes, texts.word_owners[starts].astype(np.uint64))
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(texts.words), bool)
    for shift in range(REPEAT_WINDOW):
        covered[repeated_starts + shift] = True
    return segment_sums(covered, texts.word_offsets)
