"""Fixtures that provide folders of corpus tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import make_edge_case_rows, generate_text, table

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


@pytest.fixture(scope="session")
def write_corpus(tmp_path_factory):
    """Return a function that writes the documents, labels and benchmark tables to a new folder."""

    def write(documents=(), labels=(), benchmark=()):
        folder = tmp_path_factory.mktemp("corpus")
        pq.write_table(table(documents), folder / "documents.parquet")
        pq.write_table(table(labels, LABELS_SCHEMA), folder / "labels.parquet")
        pq.write_table(table(benchmark, BENCHMARK_SCHEMA), folder / "benchmark.parquet")
        return str(folder)

    return write


@pytest.fixture(scope="session")
def awkward(write_corpus):
    labels = [
        (5, 0),
        (5, 1),
        (None, 1),
        (1, None),
        (14, 1),
        (15, 1),
        (20, 1),
        (10, 0),
        (99, 0),
    ]
    benchmark = [
        (1, None),
        (2, ""),
        (None, generate_text(4, 30)),
        (3, generate_text(8, 20)),
        (3, generate_text(8, 20)),
    ]
    return write_corpus(make_edge_case_rows(), labels, benchmark)


@pytest.fixture(scope="session")
def no_documents(write_corpus):
    return write_corpus()


@pytest.fixture(params=["stored", "awkward", "no_documents"])
def corpus(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
