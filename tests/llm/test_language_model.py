"""Test the Katz backoff model against an in-memory reference implementation."""

import string
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest
from pyspark.sql import functions as F

from rollcall.llm import queries
from rollcall.llm.language_model import (
    KatzModel,
    score_documents,
    train_and_score,
    train_katz,
)
from rollcall.llm.vocabulary import UNKNOWN_ID
from tests.llm.support import documents, generate_text, read_parquet_rows, words
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.events import recorded

START, END = " start", " end"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokens(text):
    return [*words((text or "").translate(LOWER)), END]


class ReferenceLanguageModel:
    def __init__(self, texts, order=3, min_count=1):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(len(history) + 1):
                    self.followers[history[start:]][word] += 1
        self.of_counts = Counter(
            (len(h), n) for h, f in self.followers.items() for n in f.values()
        )
        self.held = {
            history: {
                word: (count - self.discount(len(history), count)) / total
                for word, count in next_word_counts.items()
                if len(history) < 2 or count >= min_count
            }
            for history, next_word_counts in self.followers.items()
            if (total := next_word_counts.total())
        }
        self.weight = cache(self.weight)

    def events(self, text):
        sequence = (START, *tokens(text))
        return [
            (sequence[max(n - self.order + 1, 0) : n], sequence[n])
            for n in range(1, len(sequence))
        ]

    def discount(self, history_length, count):
        if count > 5:
            return 1 / 16
        n = [self.of_counts[history_length, r] for r in range(7)]
        if not n[count] or 6 * n[6] >= n[1]:
            return 1 / 2
        correction = 6 * n[6] / n[1]
        ratio = ((count + 1) * n[count + 1] / n[count] / count - correction) / (
            1 - correction
        )
        return (
            int(max(count * (1 - ratio), 1 / 16) * 1024 + 1e-9) / 1024
            if 0 < ratio < 1
            else 1 / 2
        )

    def weight(self, history):
        discounted_probs = self.held.get(history, {})
        lower_order_mass = (
            sum(self.probability(history[1:], word) for word in discounted_probs)
            if history
            else 0
        )
        return (1 - sum(discounted_probs.values())) / (1 - lower_order_mass)

    def probability(self, history, word):
        if word in self.held.get(history, {}):
            return self.held[history][word]
        return self.weight(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def score(self, text):
        return sum(log10(self.probability(*event)) for event in self.events(text))


def assert_close(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        approx_values = (
            pytest.approx(v, 1e-6, 1e-6) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)


def test_query_matches_reference_model(spark, corpus):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(corpus)]
    held_out = {
        n for n, _ in rows if n is not None and zlib.crc32(str(n).encode()) % 7 == 2
    }
    reference = ReferenceLanguageModel(text for n, text in rows if n not in held_out)
    counts = reference.followers[()]
    total = counts.total()
    expected = [
        (
            n,
            n in held_out,
            len(tokens(text)),
            sum(word in counts for word in tokens(text)),
            total,
            sum(
                log10((counts[word] + 1) / (total + len(counts) + 1))
                for word in tokens(text)
            ),
            reference.score(text),
        )
        for n, text in rows
    ]
    assert_close(
        collect_sorted_rows(queries.language_model_scores(spark, corpus)), expected
    )
    if len(rows) > 100:
        assert sum(row[6] - row[5] for row in expected if row[1]) > 0


@pytest.mark.parametrize(("order", "min_count"), [(1, 2), (3, 2), (4, 1)])
def test_ngram_orders_with_many_blocks_shards_and_replicas(
    spark, tmp_path, order, min_count
):
    rows = [(n, generate_text(n, n % 40, vocabulary=30)) for n in range(400)]
    size_limits = {"shard_tokens": 300, "block_bytes": 4000}
    train_katz(documents(spark, rows[:100]), order, min_count, **size_limits).save(
        str(tmp_path / "model")
    )

    scores = score_documents(
        documents(spark, rows),
        KatzModel.load(spark, str(tmp_path / "model")),
        **size_limits,
    )

    reference = ReferenceLanguageModel(
        [text for _, text in rows[:100]], order, min_count
    )
    assert_close(
        collect_sorted_rows(scores, "doc_id", "score"),
        [(n, reference.score(text)) for n, text in rows],
    )


def test_backoff_weights_are_computed_in_passes_with_bounded_shuffle(spark, tmp_path):
    rows = [(n, generate_text(n, 1000, vocabulary=3000)) for n in range(300)]
    with recorded(spark, tmp_path) as events:
        scores = train_and_score(
            documents(spark, rows), F.col("doc_id") < 280, shard_tokens=12_000
        )

    # A query's shuffle files are freed when it ends, so the largest query sets peak disk usage.
    assert max(events.shuffled_bytes.values()) < 9 * 300 * 1000
    reference = ReferenceLanguageModel([text for _, text in rows[:280]])
    assert_close(
        collect_sorted_rows(scores, "doc_id", "score"),
        [(n, reference.score(text)) for n, text in rows],
    )


def test_empty_passes_do_not_affect_scores(spark):
    rows = [(n, generate_text(n, n, vocabulary=5)) for n in range(6)]
    scores = train_and_score(
        documents(spark, rows), F.col("doc_id") != 4, 2, shard_tokens=1
    )
    reference = ReferenceLanguageModel([text for n, text in rows if n != 4], 2)
    assert_close(
        collect_sorted_rows(scores, "doc_id", "score"),
        [(n, reference.score(text)) for n, text in rows],
    )


def test_singleton_trigrams_are_stored_and_used(spark):
    # Only trigrams distinguish the last text from the three training texts.
    texts = ["a b c", "d b e", "f b g", "a b e"]
    docs = documents(spark, list(enumerate(texts)))
    is_training = F.col("doc_id") < 3

    trigrams = train_katz(docs.filter(is_training)).entries().filter(F.size("ids") == 3)
    scores = dict(
        collect_sorted_rows(train_and_score(docs, is_training), "doc_id", "score")
    )

    assert collect_sorted_rows(trigrams, "count") == [(1,)] * 9
    # P(c | a b) is 1/2 after discounting; P(e | a b) is 1/6 times a backoff weight of 3/5.
    assert scores[0] - scores[3] == pytest.approx(log10(5))


def test_probabilities_sum_to_one_for_every_context(spark):
    # "new" is always followed by "york", too often for Good-Turing to reserve any backoff mass.
    texts = [generate_text(n, 30, vocabulary=25) for n in range(40)] + ["new york"] * 9
    model = train_katz(documents(spark, list(enumerate(texts))))
    smoothing = model.smoothing
    ngrams = {
        tuple(ids): (count, backoff)
        for ids, count, backoff in model.entries().collect()
    }
    ngrams[()] = smoothing.tokens, smoothing.unknown

    def probability(context, word):
        if entry := ngrams.get((*context, word)):
            return (
                smoothing.discounted(len(context) + 1, entry[0])
                / 1024
                / ngrams[context][0]
            )
        weight = 10 ** ngrams.get(context, (0, 0))[1]
        return weight * probability(context[1:], word) if context else weight

    vocab_ids = [ids[0] for ids in ngrams if len(ids) == 1]
    assert len(vocab_ids) == smoothing.types
    for context in [ids for ids in ngrams if len(ids) < 3] + [
        (UNKNOWN_ID, vocab_ids[0])
    ]:
        probabilities = [
            probability(context, word) for word in [UNKNOWN_ID, *vocab_ids]
        ]
        assert sum(probabilities) == pytest.approx(1, abs=1e-6)
        assert min(probabilities) > 0


def test_empty_training_set_treats_all_words_as_unknown(spark):
    scores = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), train_katz(documents(spark, []))
    )
    assert collect_sorted_rows(scores) == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
