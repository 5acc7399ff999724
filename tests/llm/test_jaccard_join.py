"""Test the Jaccard join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import queries
from rollcall.llm.components import find_connected_components
from rollcall.llm.jaccard_join import (
    SLICE_WORDS,
    drop_near_duplicates,
    jaccard_join,
    similarity_classes,
)
from rollcall.llm.minhash import SimilarityConfig
from rollcall.llm.texts import TextBatch
from tests.llm.support import documents, generate_text, read_parquet_rows, words
from tests.support.compare import assert_same_rows, sort_rows, collect_sorted_rows
from tests.support.events import recorded


def shingles(text):
    tokens = words(text)
    return set(zip(*(tokens[shift:] for shift in range(5)))) or {tuple(tokens)}


def brute_force_similar_pairs(texts):
    shingle_sets = list(map(shingles, texts))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            overlap = len(left & right)
            if (jaccard := overlap / (len(left) + len(right) - overlap)) >= 0.8:
                yield a, b, jaccard


def expected_clusters(rows):
    cluster_labels, degree = list(range(len(rows))), Counter()
    for a, b, _ in brute_force_similar_pairs([text for _, text in rows]):
        degree.update([a, b])
        cluster_labels = [
            cluster_labels[a] if label == cluster_labels[b] else label
            for label in cluster_labels
        ]
    min_doc_ids = {}
    for label, (doc_id, _) in zip(cluster_labels, rows):
        if doc_id is not None:
            min_doc_ids[label] = min(doc_id, min_doc_ids.get(label, doc_id))
    return sort_rows(
        (doc_id, min_doc_ids.get(cluster_labels[n]), degree[n])
        for n, (doc_id, _) in enumerate(rows)
    )


def apply_random_edits(text, seed, num_edits):
    tokens, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.random()}"
    return " ".join(tokens)


def test_query_matches_brute_force(spark, corpus):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(corpus)]
    clusters = queries.near_duplicate_classes(spark, corpus)
    assert collect_sorted_rows(
        clusters, "doc_id", "class_id", "n_links"
    ) == expected_clusters(rows)


@pytest.mark.parametrize(
    "slice_words", [SLICE_WORDS, 5000], ids=["whole buckets", "tiles"]
)
def test_finds_each_similar_pair_once_in_large_cluster(spark, slice_words):
    original = generate_text("original", 200)
    passage = generate_text("passage", 60)
    texts = [apply_random_edits(original, n, 1 + n % 6) for n in range(200)]
    texts += [f"{generate_text(n, 40)} {passage}" for n in range(100)]
    rows = list(enumerate(texts + texts[:3] * 20))

    join = jaccard_join(documents(spark, rows), slice_words=slice_words)

    expected_pairs = list(brute_force_similar_pairs(texts))
    assert 1000 < len(expected_pairs) < 15_000
    assert_same_rows(
        [
            (*sorted(pair), jaccard)
            for *pair, jaccard in collect_sorted_rows(join.pairs())
        ],
        expected_pairs,
    )
    assert collect_sorted_rows(
        join.classes(), "doc_id", "class_id", "n_links"
    ) == expected_clusters(rows)


def test_hub_optimization_preserves_clusters_and_link_counts(spark):
    text_a = generate_text("first", 200)
    text_b = generate_text("other", 150)
    # Two overlapping clusters, a separate one, a chain of increasing edits, and blank texts.
    texts = [apply_random_edits(text_a, n, 1 + n % 6) for n in range(120)]
    texts += [
        apply_random_edits(apply_random_edits(text_a, "second", 4), -n, n % 3)
        for n in range(90)
    ]
    texts += [apply_random_edits(text_b, n, 1 + n % 3) for n in range(80)]
    texts += [apply_random_edits(text_b, "drift", n) for n in range(30)]
    texts += [" " * n for n in range(600)]
    rows = [*enumerate(texts + texts[:3] * 5), (None, text_a), (None, None)]
    docs = documents(spark, rows)
    expected = expected_clusters(rows)

    clusters = similarity_classes(docs, slice_words=3000)
    deduplicated = drop_near_duplicates(docs, slice_words=3000)

    assert collect_sorted_rows(clusters, "doc_id", "class_id", "n_links") == expected
    assert collect_sorted_rows(deduplicated, "doc_id") == sort_rows(
        {(class_id,) for _, class_id, _ in expected}
    )


@pytest.mark.parametrize(
    ("find", "edits"), [(similarity_classes, 1), (drop_near_duplicates, 3)]
)
def test_shuffled_rows_scale_linearly_with_near_duplicates(
    spark, tmp_path, find, edits
):
    original = generate_text("original", 200)
    shuffled_rows = []
    for num_copies in (150, 600):
        rows = enumerate(
            [
                original,
                *(apply_random_edits(original, n, edits) for n in range(num_copies)),
            ]
        )
        with recorded(spark, tmp_path) as events:
            find(documents(spark, rows), slice_words=2000)
        shuffled_rows.append(events.shuffled_rows)
    assert shuffled_rows[1] < 5 * shuffled_rows[0]


def test_keeps_one_row_per_cluster(spark):
    tokens = [f"w{n}" for n in range(104)]
    # Shingle overlaps of 80/100 and 64/80 are exactly at the threshold; 51/64 is just below it.
    original, direct_match, transitive_match, below_threshold = (
        " ".join(tokens[: n + 4]) for n in (100, 80, 64, 51)
    )
    rows = [
        (7, original),
        (None, original),
        (5, direct_match),
        (5, direct_match),
        (6, transitive_match),
        (5, below_threshold),
    ]
    rows += [
        (2, None),
        (1, " "),
        (3, ""),
        (None, "no id"),
        (8, "a b"),
        (9, "a  b"),
        (10, "A b"),
    ]
    docs = documents(spark, rows)

    deduplicated = jaccard_join(docs).keep_one_per_class(docs)

    expected = [
        (5, direct_match),
        (5, below_threshold),
        (1, " "),
        (None, "no id"),
        (8, "a b"),
        (10, "A b"),
    ]
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        documents(spark, expected)
    )


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(100_000) + 0.5) / 100_000
    likelihood = grid**30 * (1 - grid) ** 10
    tail = likelihood[grid >= 0.8].sum() / likelihood.sum()
    assert SimilarityConfig().posterior(40)[30] == pytest.approx(tail, rel=1e-6)


def test_pruning_drops_pairs_that_only_share_a_passage():
    passage = generate_text("passage", 100)
    config = SimilarityConfig()
    texts = [f"{generate_text(n, 60)} {passage}" for n in range(30)]
    signatures = config.signatures(
        TextBatch(pa.array([*texts, apply_random_edits(texts[0], 1, 2)]))
    )
    pairs = np.array(list(combinations(range(31), 2))).T
    remaining_pairs = config.prune(
        signatures, pairs, np.zeros(pairs.shape[1], np.uint8)
    )
    assert remaining_pairs.T.tolist() == [[0, 30]]


def test_rejects_lsh_bands_with_low_recall():
    with pytest.raises(ValueError, match="miss"):
        SimilarityConfig(threshold=0.5)
    SimilarityConfig(threshold=0.5, bands=64, band_size=2)


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(300, 400)), (500, 500)]
    components = find_connected_components(
        spark.createDataFrame([(max(e), min(e)) for e in edges], "node long, root long")
    )
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 300) for n in [*range(301, 400), 999]
    ]
    assert collect_sorted_rows(components) == expected
