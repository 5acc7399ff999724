"""Test running individual corpus operators from the command line."""

from rollcall.llm.__main__ import main
from rollcall.llm.token_files import TokenFiles
from rollcall.sinks.releases import get_latest_release
from tests.support.compare import collect_sorted_rows


def test_query_results_accumulate_in_one_output_folder(
    spark, write_corpus, output, capsys
):
    folder = write_corpus([(1, "one two", "web"), (2, None, None)])

    for query in ("token_files", "token_counts"):
        main([query, "--tables", folder, "--output", output])

    release = get_latest_release(spark, output)
    assert capsys.readouterr().out.endswith(release.listing())
    assert collect_sorted_rows(release.read("token_counts"), "doc_id", "n_tokens") == [
        (1, 2),
        (2, 0),
    ]
    index = TokenFiles(spark, release.folder("tokens")).index
    assert collect_sorted_rows(index, "doc_id", "n_tokens") == [(1, 3), (2, 1)]
