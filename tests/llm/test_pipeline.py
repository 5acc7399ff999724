"""Test the corpus pipeline from raw documents to token files."""

from collections import Counter

import pytest

import corpus_pipeline
from rollcall.llm.token_files import TokenFiles
from rollcall.sinks.releases import get_latest_release
from tests.llm.support import make_edge_case_rows, documents, generate_text
from tests.support.compare import collect_sorted_rows


def test_pipeline_filters_deduplicates_decontaminates_and_mixes(spark, write_corpus):
    benchmark_text = generate_text("item", 30)
    clean = [(n, generate_text(n, 120), "ab"[n % 2]) for n in range(60)]
    # Deliberately corrupt these texts so they fail the quality filter.
    low_quality = [
        (n, generate_text(n, 120).replace(" ", "$$$ "), "a") for n in range(100, 130)
    ]
    duplicates = [(200, clean[0][1], "b"), (201, clean[1][1] + " and more", "a")]
    contaminated = (300, f"{generate_text(300, 90)} {benchmark_text}", "b")
    labels = [(row[0], 1) for row in clean[:40]] + [
        (row[0], 0) for row in low_quality[:20]
    ]
    folder = write_corpus(
        [*clean, *low_quality, *duplicates, contaminated], labels, [(1, benchmark_text)]
    )

    output_counts = Counter(
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, folder), "doc_id"
        )
    )

    # Source a would get 5/7 of the mix but is capped at two epochs, leaving one epoch for source b.
    assert output_counts == {
        doc_id: 2 if source == "a" else 1 for doc_id, _, source in clean
    }


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_schema(
    spark, awkward, name, stage, rows
):
    docs = documents(spark, rows)
    result = stage(spark, docs, awkward)
    if name == "token_files":
        assert collect_sorted_rows(result, "doc_id") == collect_sorted_rows(
            docs, "doc_id"
        )
    else:
        assert result.dtypes == docs.dtypes
        assert set(collect_sorted_rows(result)) <= set(collect_sorted_rows(docs))
        assert result.isEmpty() == (not rows)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, write_corpus, output, monkeypatch, capsys
):
    rows = [(n, generate_text(n % 10, 80), "web") for n in range(12)]
    folder = write_corpus(rows)
    original_write = corpus_pipeline.write_and_verify_tokens

    def write_then_interrupt(docs, tokens):
        original_write(docs, tokens)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(corpus_pipeline, "write_and_verify_tokens", write_then_interrupt)
        corpus_pipeline.publish(spark, folder, output)
    partial_release = get_latest_release(spark, output)

    corpus_pipeline.main(["--tables", folder, "--output", output])

    final_release = get_latest_release(spark, output)
    assert len(partial_release.datasets) == 4
    assert all(
        final_release.paths(name) == partial_release.paths(name)
        for name in partial_release.datasets
    )
    assert list(final_release.marks["rows"].values()) == [12, 10, 10, 15, 15]
    assert final_release.folder("tokens") in capsys.readouterr().out
    written = TokenFiles(spark, final_release.folder("tokens")).read()
    assert collect_sorted_rows(written, "doc_id") == collect_sorted_rows(
        final_release.read("source_mixing"), "doc_id"
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.publish(spark, write_corpus(rows[1:]), output)
