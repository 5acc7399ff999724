"""Test the quality rules and the quality classifier."""

import zlib

import duckdb
import numpy as np
import pytest

from rollcall.llm import queries
from rollcall.llm.labels import sample_labelled_documents
from rollcall.llm.quality_classifier import (
    BoostingConfig,
    fit_additive_model,
    fit_quality_classifier,
    keep_good_documents,
    score_quality,
)
from rollcall.llm.quality_rules import apply_quality_rules, fit_ngram_model
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    labels,
    generate_text,
    read_parquet_rows,
)
from tests.support.compare import sort_rows, collect_sorted_rows


def junk(seed):
    """Generate deliberately low-quality text."""
    return generate_text(seed, 80).upper().replace(" ", "!! ")


def test_counts_match_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'"
        )
        expected = connection.sql(queries.QUALITY_COUNTS_SQL)
        result = queries.quality_rules(spark, corpus)
        assert collect_sorted_rows(result, *expected.columns) == sort_rows(
            expected.fetchall()
        )
    assert result.where("kept != (NOT base_failed AND probability >= 0.5)").isEmpty()


def test_counts_and_thresholds_match_known_values(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    rows = [
        (1, "a b c #é\na b c #é\n\n\nb c"),
        (2, " ".join(distinct_words)),
        (3, " ".join(distinct_words[:49])),
        (4, " ".join(["x"] * 25 + distinct_words[:25])),
        (5, " ".join(["x"] * 26 + distinct_words[:24])),
        (6, None),
    ]
    docs = documents(spark, rows)
    result = collect_sorted_rows(
        apply_quality_rules(docs, fit_ngram_model(docs, labels(spark, [])))
    )
    assert result[0] == (1, 10, 12, 2, 1, 8, True, False, 0.5)
    assert [row[7] for row in result[1:5]] == [True, False, True, False]
    assert result[5] == (6, 0, 0, 0, 0, 0, True, False, 0.5)


def test_rules_are_accurate_on_held_out_labels(spark, stored):
    docs, true_labels = (
        queries.read_corpus_table(spark, stored, n) for n in ("documents", "labels")
    )
    model = fit_ngram_model(docs, true_labels.where("doc_id % 3 > 0"))
    scored = apply_quality_rules(docs, model).join(
        true_labels.where("doc_id % 3 = 0"), "doc_id"
    )
    predictions = collect_sorted_rows(
        scored.where("NOT base_failed"), "kept", "quality"
    )
    assert sum(not quality for _, quality in predictions) > 5
    assert np.mean([predicted == quality for predicted, quality in predictions]) > 0.97


def test_probabilities_are_calibrated_with_noisy_labels(spark):
    rng = np.random.default_rng(1)
    rows = [(n, junk(n) if n % 2 else generate_text(n, 80)) for n in range(1200)]
    noisy_labels = [
        (n, int(rng.random() < (0.3 if n % 2 else 0.8))) for n in range(1000)
    ]
    model = fit_ngram_model(documents(spark, rows), labels(spark, noisy_labels))
    held_out = apply_quality_rules(documents(spark, rows[1000:]), model).toPandas()
    means = held_out.groupby(held_out.doc_id % 2).probability.mean()
    assert means.tolist() == pytest.approx([0.8, 0.3], abs=0.06)


def test_sample_is_bounded_and_handles_conflicting_or_invalid_labels(spark):
    docs = documents(spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")])
    raw_labels = labels(
        spark, [(1, 1), (1, 0), (2, 1), (3, None), (3, 7), (None, 1), (9, 1)]
    )
    assert collect_sorted_rows(sample_labelled_documents(docs, raw_labels, 10)) == [
        (1, 0, "a"),
        (2, 1, ""),
    ]
    assert sample_labelled_documents(docs, raw_labels, 1).count() == 1


def test_every_document_gets_a_score(spark, corpus):
    scores = collect_sorted_rows(queries.quality_scores(spark, corpus))
    ids = [row["doc_id"] for row in read_parquet_rows(corpus)]
    expected_split = [
        (n, n is not None and zlib.crc32(str(n).encode()) % 3 == 1) for n in ids
    ]
    assert [row[:2] for row in scores] == sort_rows(expected_split)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scores
    )


def test_classifier_is_accurate_on_held_out_labels_without_leakage(spark, stored):
    docs, true_labels = (
        queries.read_corpus_table(spark, stored, n) for n in ("documents", "labels")
    )
    scores = queries.quality_scores(spark, stored)
    predictions = collect_sorted_rows(
        scores.join(true_labels, "doc_id").where("held_out"), "predicted", "quality"
    )
    assert np.mean([predicted == quality for predicted, quality in predictions]) > 0.97

    flipped_labels = true_labels.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) quality"
    )
    retrained_scores = score_quality(docs, queries.quality_model(docs, flipped_labels))
    assert collect_sorted_rows(retrained_scores) == collect_sorted_rows(
        scores, "doc_id", "score"
    )


def test_pairwise_term_learns_feature_interaction():
    rng = np.random.default_rng(2)
    training, held_out = (
        {name: rng.normal(size=3000) for name in "abcd"} for _ in range(2)
    )
    targets = [
        ((rows["a"] > 0) ^ (rows["c"] > 0)).astype(int) for rows in (training, held_out)
    ]

    def accuracy(model):
        return np.mean((model.probabilities(held_out) >= 0.5) == targets[1])

    pairwise_model = fit_additive_model(training, targets[0], BoostingConfig(pairs=1))
    assert list(pairwise_model.terms[-1].edges) == ["a", "c"]
    assert accuracy(pairwise_model) > 0.9
    assert (
        accuracy(fit_additive_model(training, targets[0], BoostingConfig(pairs=0)))
        < 0.6
    )


@pytest.mark.parametrize(
    ("given", "kept"), [([], True), ([(14, 1)], True), ([(14, 0)], False)]
)
def test_filter_with_fewer_than_two_classes_keeps_all_rows_or_none(spark, given, kept):
    docs = documents(spark, make_edge_case_rows())
    result = keep_good_documents(
        docs, fit_quality_classifier(docs, labels(spark, given))
    )
    assert result.columns == docs.columns
    assert collect_sorted_rows(result) == (collect_sorted_rows(docs) if kept else [])


def test_scores_text_with_invalid_utf8(spark):
    docs = spark.sql("SELECT 1 doc_id, string(X'61FF2062') text")
    model = fit_ngram_model(docs, labels(spark, []))
    assert collect_sorted_rows(
        apply_quality_rules(docs, model), "n_words", "word_chars"
    ) == [(2, 3)]
