"""Token windows with numbers, names and units replaced by typed placeholders.

``Mia ran 5 km`` and ``Jon Berg ran twelve miles`` both become ``<name> ran <number> <unit>``. Token
types are context-independent, so a passage has the same template wherever it appears.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollcall.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    window_hashes,
)
from rollcall.llm.lexing import Tokens, tokenize
from rollcall.llm.texts import TextBatch, to_record_batch

NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion dozen
"""
# Currency, percentage, length, mass, volume, time, speed, temperature, energy and data size.
UNITS = """
$ € £ ¥ ₹ dollar dollars cent cents euro euros pound pounds yen rupee rupees % percent
mm cm km meter meters metre metres centimeter centimeters centimetre centimetres kilometer
kilometers kilometre kilometres inch inches foot feet ft yard yards mile miles
mg kg gram grams kilogram kilograms ton tons tonne tonnes ounce ounces oz lb lbs
ml liter liters litre litres gallon gallons pint pints cup cups
second seconds minute minutes hour hours day days week weeks month months year years
mph kph ° degree degrees celsius fahrenheit kelvin joule joules watt watts volt volts calorie
calories byte bytes kb mb gb tb
"""
# Words that are often capitalised because they start a sentence, but are not names.
SENTENCE_OPENERS = """
the an this that these those there it its he she his her they their we our you your my each every
all some no not if then when while after before since because but and or so as at by for from in of
on to with what which who whom whose where why how is are was were do does did can could would
should has have had find compute calculate solve let given suppose
"""

WINDOW_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "templated": pa.bool_(),
        "width": pa.int32(),
        "position": pa.int32(),
        "whole_text": pa.bool_(),
        "slots": pa.list_(pa.int64()),
        "first_slot": pa.int32(),
        "first_token": pa.int32(),
        "last_token": pa.int32(),
        "n_tokens": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)

_LITERAL, _NAME, _NUMBER, _UNIT = range(4)


def _build_lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the lexicon words and their token types."""
    tokens = tokenize(TextBatch(pa.array([NUMBER_WORDS, UNITS, SENTENCE_OPENERS])))
    types = np.repeat(
        np.array([_NUMBER, _UNIT, _LITERAL], np.uint8), np.diff(tokens.offsets)
    )
    order = np.argsort(tokens.hashes)
    return tokens.hashes[order], types[order]


_LISTED, _LISTED_TYPES = _build_lexicon()
_LEXICON_PREFILTER = np.isin(np.arange(2**16), _LISTED.astype(np.uint16))


class _SymbolView(NamedTuple):
    """Texts encoded as symbols. Each spans the tokens between two ``bounds`` and may be a slot."""

    symbols: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray


def iter_window_batches(
    texts: TextBatch,
    widths: Iterable[int],
    select_positions: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield ``(text_ids, batch)``: each window's text index and a :data:`WINDOW_SCHEMA` batch.

    Texts are scanned twice: as literal tokens, to find copies regardless of case, and as templates.
    A ``templated`` window has at least one slot. ``slots`` holds the hashes of the slot values,
    which are odd for names. ``select_positions`` takes the window keys and returns the positions
    to keep.
    """
    tokens = tokenize(texts)
    literal_view = _SymbolView(
        tokens.hashes, np.zeros_like(tokens.hashes), np.arange(len(tokens.hashes) + 1)
    )
    for templated, view in enumerate([literal_view, _build_template_view(tokens)]):
        offsets = np.searchsorted(view.bounds, tokens.offsets)
        slot_positions = np.flatnonzero(view.slots)
        for width in widths:
            keys = window_hashes(view.symbols, width)
            positions = select_positions(keys)
            text_ids = np.searchsorted(offsets, positions, "right") - 1
            slots = view.slots[positions[:, None] + np.arange(width)]
            n_slots = np.count_nonzero(slots, axis=1)
            in_one_text = positions + width <= offsets[text_ids + 1]
            is_valid = in_one_text & (templated <= n_slots)
            positions = positions[is_valid]
            text_ids = text_ids[is_valid]
            slots = slots[is_valid]
            first_token = view.bounds[positions]
            last_token = view.bounds[positions + width] - 1
            columns = {
                "key": keys[positions].view(np.int64),
                "templated": np.full(len(positions), bool(templated)),
                "width": np.full(len(positions), width),
                "position": positions - offsets[text_ids],
                "whole_text": np.diff(offsets)[text_ids] == width,
                "slots": to_list_array(
                    slots[slots != 0].view(np.int64),
                    lengths_to_offsets(n_slots[is_valid]),
                ),
                "first_slot": slot_positions.searchsorted(positions)
                - slot_positions.searchsorted(offsets[text_ids]),
                "first_token": first_token - tokens.offsets[text_ids],
                "last_token": last_token - tokens.offsets[text_ids],
                "n_tokens": np.diff(tokens.offsets)[text_ids],
                "start": tokens.starts[first_token] - texts.char_offsets[text_ids],
                "end": tokens.ends[last_token] - texts.char_offsets[text_ids],
            }
            yield text_ids, to_record_batch(columns, WINDOW_SCHEMA)


def _build_template_view(tokens: Tokens) -> _SymbolView:
    types = tokens.numeric * np.uint8(_NUMBER) | tokens.capitalised * np.uint8(_NAME)
    candidates = np.flatnonzero(_LEXICON_PREFILTER[tokens.hashes.astype(np.uint16)])
    lexicon_indices = np.searchsorted(_LISTED[:-1], tokens.hashes[candidates])
    in_lexicon = _LISTED[lexicon_indices] == tokens.hashes[candidates]
    types[candidates[in_lexicon]] = _LISTED_TYPES[lexicon_indices[in_lexicon]]
    # Merge same-type tokens at most one character apart into one slot, e.g. Mary Ann, twenty-one.
    is_boundary = np.ones(len(types) + 1, bool)
    has_gap = tokens.starts[1:] - tokens.ends[:-1] > 1
    is_boundary[1:-1] = (types[1:] == _LITERAL) | (types[1:] != types[:-1]) | has_gap
    is_boundary[tokens.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    types = types[bounds[:-1]]
    hashes = segment_sums(tokens.hashes, bounds, np.uint64)
    is_slot = types != _LITERAL
    slots = (hashes << 2 | 2 | (types == _NAME)) * is_slot
    return _SymbolView(np.where(is_slot, types, hashes), slots, bounds)
