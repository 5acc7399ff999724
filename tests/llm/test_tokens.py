"""Test token counts and token files against the tokenizers library run on full texts."""

import hashlib
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer, models, pre_tokenizers

from rollcall.llm import queries, token_files
from rollcall.llm.pieces import tokenizer_path
from rollcall.llm.token_counts import count_tokens, find_whole_tokens
from rollcall.llm.token_files import TokenFiles, write_token_files
from tests.llm.support import documents, generate_text, read_parquet_rows
from tests.support.compare import sort_rows, collect_sorted_rows

BYTES, WORDS = map(
    tokenizer_path, [queries.COUNTING_TOKENIZER, queries.TRAINING_TOKENIZER]
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 \u180e \u200b   \u3000\x00\x7f",
    *"aZéÉàßİΣ漢\u0897\u030c\u0301\U0001f3b2\U00010d50²½7.,!?'#*<|>",
    *["  ", "'s", "'LL", " the", "The", "2024", "<|endoftext|>", "<|startoftext|>"],
]


def encode(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def generate_random_text_rows():
    rng = random.Random(6)
    return [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 40))) for n in range(4000)]


def test_token_counts_match_tokenizers_library(spark, corpus):
    rows = read_parquet_rows(corpus)
    expected = [
        (row["doc_id"], len((row["text"] or "").encode()), len(ids), len(ids) > 1024)
        for row, ids in zip(rows, encode(BYTES, [row["text"] for row in rows]))
    ]
    assert collect_sorted_rows(
        queries.token_counts(spark, corpus).drop("n_whole_tokens")
    ) == sort_rows(expected)


def test_token_counts_handle_mixed_whitespace_and_unicode(spark):
    rows = generate_random_text_rows()
    expected = list(enumerate(map(len, encode(BYTES, [text for _, text in rows]))))
    assert (
        collect_sorted_rows(
            count_tokens(documents(spark, rows), BYTES), "doc_id", "n_tokens"
        )
        == expected
    )


def test_whole_tokens_exclude_entries_unreachable_by_bpe_merges(spark, tmp_path):
    # Synthetic vocabulary: b and c merge first, so "abc" is never encoded as a single token.
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", ".", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert find_whole_tokens(tokenizer) == set(vocabulary) - {"abc"}
    counts_df = count_tokens(
        documents(spark, [(1, "abc.ab")]), str(tmp_path / "tiny.json")
    )
    assert collect_sorted_rows(counts_df, "n_tokens", "n_whole_tokens") == [(4, 2)]


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), WORDS)


def test_token_files_contain_all_documents_in_id_order(spark, corpus):
    rows = read_parquet_rows(corpus)
    expected = [
        (row["doc_id"], len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4").tobytes()))
        for row, ids in zip(rows, encode(WORDS, [row["text"] for row in rows]))
    ]
    result_df = queries.token_files(spark, corpus)
    assert collect_sorted_rows(result_df.drop("start")) == sort_rows(expected)
    spans = collect_sorted_rows(result_df, "start", "n_tokens", "doc_id")
    assert [start for start, _, _ in spans] == [0, *accumulate(n for _, n, _ in spans)][
        :-1
    ]
    sort_keys = [(doc_id is None, doc_id) for *_, doc_id in spans]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("tokenizer_file", "end_id"), [(WORDS, 1), (BYTES, 2**16)], ids=["words", "bytes"]
)
def test_token_ids_round_trip_across_shards(
    spark, output, monkeypatch, tokenizer_file, end_id
):
    monkeypatch.setattr(token_files, "_SHARD_INPUT_BYTES", 1)
    rows = generate_random_text_rows()
    write_token_files(documents(spark, rows[::-1]), output, tokenizer_file, end_id)

    files = TokenFiles(spark, output)
    expected = [
        [*ids, end_id] for ids in encode(tokenizer_file, [text for _, text in rows])
    ]
    offsets = [0, *accumulate(map(len, expected))]
    assert len(list(Path(output).glob("shards/*.bin"))) > 1
    assert collect_sorted_rows(files.read()) == [
        (n, offsets[n], ids) for n, ids in enumerate(expected)
    ]
    subset_df = files.read(files.index.filter("doc_id IN (17, 18, 39, 3999)"))
    assert collect_sorted_rows(subset_df, "doc_id", "ids") == [
        (n, expected[n]) for n in (17, 18, 39, 3999)
    ]


@pytest.fixture
def short_documents(spark, output):
    rows = [
        (n, f"{generate_text(n, 12)} Please read the terms of use before you go on.")
        for n in range(500)
    ]
    return write_token_files(documents(spark, rows), output, WORDS, 1)


def test_frame_is_readable_without_spark_and_dictionary_improves_compression(
    short_documents, output
):
    dictionary = Path(output, "dictionary.zstd").read_bytes()
    entry = short_documents.index.filter("doc_id = 7").first()
    shard = Path(output, entry.file).read_bytes()
    frame = shard[entry.offset : entry.offset + entry.length]

    token_bytes = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(frame)

    assert zstandard.ZstdCompressionDict(dictionary).dict_id() != 0
    assert shard.startswith(hashlib.sha256(dictionary).digest())
    assert len(np.frombuffer(token_bytes, "<u2")) == entry.n_tokens
    assert len(frame) < 0.8 * len(
        zstandard.ZstdCompressor(write_checksum=True).compress(token_bytes)
    )


def test_rejects_overwrites_and_corrupt_shards(spark, short_documents, output):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output, WORDS, 1)
    # Deliberately corrupt the last frame's checksum, then the dictionary hash.
    (shard,) = Path(output).glob("shards/*.bin")
    content = shard.read_bytes()
    for corrupt_content, expected_error in [
        (content[:-4] + bytes(4), "checksum"),
        (bytes(4) + content[4:], "another"),
    ]:
        shard.write_bytes(corrupt_content)
        with pytest.raises(Exception, match=expected_error):
            short_documents.read().collect()
