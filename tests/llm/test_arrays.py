"""Test executor-side helpers against plain Python equivalents."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.arrays import slice_by_weight, string_hashes
from rollcall.llm.components import find_local_components
from rollcall.llm.lexing import tokenize
from rollcall.llm.pieces import StringCache
from rollcall.llm.shards import pack, sum_by_key, unpack
from rollcall.llm.texts import TextBatch
from tests.llm.support import words

no_deadline = settings(deadline=None, database=None)
strings = st.lists(st.text("ab \n\x00é\U0001f3b2", max_size=30), max_size=8)


@no_deadline
@given(strings)
def test_text_batch_handles_sliced_array(texts):
    batch = TextBatch(pa.array(["before", *texts, "after"])[1:-1])
    assert batch.words.to_pylist() == [word for text in texts for word in words(text)]
    assert np.diff(batch.word_offsets).tolist() == [len(words(text)) for text in texts]
    assert batch.chars.tolist() == [ord(char) for char in "".join(texts)]


@no_deadline
@given(strings)
def test_hashes_match_iff_strings_are_equal(texts):
    hashes = string_hashes(pa.array(texts + texts[::-1], pa.string())).tolist()
    assert hashes == hashes[::-1]
    assert len(set(hashes)) == len(set(texts))


def test_slice_by_weight_covers_input_and_isolates_oversized_items():
    weights = np.array([2, 2, 9, 1, 0, 3, 1])
    assert [weights[chunk].tolist() for chunk in slice_by_weight(weights, 4)] == [
        [2, 2],
        [9],
        [1, 0, 3],
        [1],
    ]


@no_deadline
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 255, 256, 2**33, 2**40])] * 4)))
def test_wide_keys_are_summed_and_packed_losslessly(entries):
    matrix = np.array(entries, np.int64).reshape(-1, 4).T
    totals = Counter()
    for *key, value in entries:
        totals[*key] += value
    summed = sum_by_key(matrix, 3)
    assert summed.T.tolist() == [[*key, total] for key, total in sorted(totals.items())]
    for original in (matrix, summed):
        boundaries = np.array([0, original.shape[1] // 3, original.shape[1]])
        unpacked, offsets = unpack(pa.array(pack(original, boundaries)))
        assert (unpacked.tolist(), offsets.tolist()) == (
            original.tolist(),
            boundaries.tolist(),
        )


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_components_use_minimum_node_as_root(edges):
    expected = list(range(20))
    for edge in edges:
        low, high = sorted(expected[node] for node in edge)
        expected = [low if root == high else root for root in expected]
    assert (
        find_local_components(20, np.array(edges, np.int64).reshape(-1, 2).T).tolist()
        == expected
    )


def test_string_cache_is_correct_after_eviction():
    computed = []

    def compute_lengths(cache_misses):
        computed.extend(cache_misses.to_pylist())
        return pa.array(map(len, cache_misses.to_pylist()), pa.int64())

    cache = StringCache(compute_lengths, capacity=2)
    for batch in (["a", "bb", "a"], ["bb", "ccc"], ["ccc", "a"]):
        assert cache(pa.array(batch)).to_pylist() == list(map(len, batch))
    assert computed == ["a", "bb", "ccc", "ccc"]


def test_tokens_do_not_cross_text_boundaries():
    texts = ["Ann paid $1,250.5 for 5km, 4.", "0 漢字 ab", "", "cd"]
    tokens = tokenize(TextBatch(pa.array(texts)))
    joined = "".join(texts)
    token_strings = [
        joined[start:end] for start, end in zip(tokens.starts, tokens.ends)
    ]
    assert token_strings == "Ann paid $ 1,250.5 for 5 km 4 0 漢 字 ab cd".split()
    assert tokens.offsets.tolist() == [0, 8, 12, 12, 13]
