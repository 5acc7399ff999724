"""Tokenize texts into words and numbers, ignoring case, whitespace and punctuation."""

import unicodedata
from typing import NamedTuple

import numpy as np

from rollcall.llm.arrays import span_hashes
from rollcall.llm.texts import TextBatch

_GAP, _LETTER, _DIGIT, _SIGN = range(4)
# Characters outside the Basic Multilingual Plane, mostly emoji, are treated as separators.
_BMP_CHARS = [chr(code) for code in range(2**16)]


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    # Kana and ideographs are written without spaces, so each is a token, like a currency symbol.
    if (
        category == "Sc"
        or char in "%°"
        or category == "Lo"
        and "\u3040" <= char <= "\u9fff"
    ):
        return _SIGN
    return _LETTER if category[0] in "LM" else _DIGIT if category[0] == "N" else _GAP


_CHAR_CLASSES = np.array([_classify_char(char) for char in _BMP_CHARS], np.uint8)
_LOWERCASE_TABLE = np.array(
    [ord(char.lower()[0].replace("ς", "σ")) for char in _BMP_CHARS], "<u2"
)


class Tokens(NamedTuple):
    """The tokens of a batch of texts, stored as flat arrays.

    Attributes:
        starts, ends: Each token's span in the texts' code points.
        offsets: The boundaries of each text in the token arrays.
        hashes: The hash of each lowercased token.
        numeric: Whether each token is a number, such as ``7`` or ``1,250.5``.
        capitalised: Whether each token starts with an uppercase letter followed by a lowercase one.
    """

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    numeric: np.ndarray
    capitalised: np.ndarray


def tokenize(texts: TextBatch) -> Tokens:
    """Split texts into runs of letters, numbers and single-character symbols."""
    chars = texts.chars
    classes = _CHAR_CLASSES.take(chars, mode="clip")
    lowercase = _LOWERCASE_TABLE.take(chars, mode="clip")
    is_boundary = np.zeros(len(chars) + 1, bool)
    is_boundary[texts.char_offsets] = True
    between_digits = (
        np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
    )
    is_digit_separator = (
        np.isin(chars[between_digits], list(b".,"))
        & ~is_boundary[between_digits]
        & ~is_boundary[between_digits + 1]
    )
    classes[between_digits[is_digit_separator]] = _DIGIT
    is_boundary[1:-1] |= (classes[1:] != classes[:-1]) | (classes[1:] == _SIGN)
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[boundaries[:-1]] != _GAP)
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    second_indices = np.minimum(starts + 1, ends - 1)
    return Tokens(
        starts,
        ends,
        np.searchsorted(starts, texts.char_offsets),
        span_hashes(lowercase.view(np.uint8), 2 * starts, 2 * (ends - starts)),
        classes[starts] == _DIGIT,
        (lowercase[starts] != chars[starts])
        & (lowercase[second_indices] == chars[second_indices]),
    )
