"""Test source mixing by systematic sampling."""

from collections import Counter, defaultdict
from itertools import cycle
from math import ceil, floor

import duckdb
import pytest

from rollcall.llm import queries
from rollcall.llm.mixing import apply_mix, plan_mix
from tests.llm.support import make_edge_case_rows, documents, generate_text
from tests.support.compare import sort_rows, collect_sorted_rows


def redistribute_capped_targets(sizes):
    """Cap each target at twice its source size, redistributing the excess until all targets fit."""
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([5, 2, 1])))
    targets = {}
    while weights:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [source for source in shares if shares[source] > 2 * sizes[source]]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]
    return targets


def test_each_source_is_within_one_document_of_its_target(spark, corpus):
    mix = queries.source_mix(spark, corpus)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'"
        )
        sizes = connection.sql(queries.SOURCE_SIZES_SQL).fetchall()
    assert collect_sorted_rows(mix, "doc_id", "size", "source_size") == sort_rows(sizes)

    by_source = defaultdict(list)
    for row in mix.collect():
        by_source[row.source].append(row)
    targets = redistribute_capped_targets(
        {source: rows[0].source_size for source, rows in by_source.items()}
    )
    for source, rows in by_source.items():
        epochs = targets[source] / rows[0].source_size
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        assert {row.copies for row in rows} <= {floor(epochs), ceil(epochs)}
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max(
            row.size for row in rows
        )


def test_named_weights_with_cap_produce_expected_targets(spark):
    rows = [(n, "a b", "big") for n in range(8)]
    rows += [(8, "a b", None), (9, "a b", "unlisted"), (10, None, "wordless")]
    plan = plan_mix(
        documents(spark, rows), {"big": 1, None: 3, "wordless": 1}, volume=0.6
    )
    totals = plan.groupBy("source", "target").sum("copies")
    assert collect_sorted_rows(totals) == [
        (None, 4.0, 2),
        ("big", 8.0, 4),
        ("unlisted", 0.0, 0),
        ("wordless", 0.0, 0),
    ]


def test_plan_depends_on_the_seed_but_not_on_partitioning(spark, configure):
    rows = [
        (n, generate_text(n, 5 + n % 3), "hot" if n % 3 else f"s{n % 7}")
        for n in range(600)
    ]

    def get_copy_counts(docs, seed=0):
        return collect_sorted_rows(
            plan_mix(docs, [5, 2, 1], 1.1, seed=seed), "doc_id", "copies"
        )

    baseline = get_copy_counts(documents(spark, rows))
    assert get_copy_counts(documents(spark, rows), seed=1) != baseline
    configure("spark.sql.shuffle.partitions", "13")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert get_copy_counts(documents(spark, rows[::-1]).repartition(5)) == baseline


@pytest.mark.usefixtures("as_if_large")
def test_output_rows_match_plan(spark):
    docs = documents(spark, make_edge_case_rows() + [(50, "again and again", "a")] * 7)
    plan = queries.production_mix(docs)
    planned_counts = Counter()
    for doc_id, source, copies in collect_sorted_rows(
        plan, "doc_id", "source", "copies"
    ):
        planned_counts[doc_id, source] += copies

    mixed = apply_mix(docs, plan)

    assert mixed.dtypes == docs.dtypes
    assert set(collect_sorted_rows(mixed)) <= set(collect_sorted_rows(docs))
    assert Counter(collect_sorted_rows(mixed, "doc_id", "source")) == planned_counts


@pytest.mark.parametrize("weights", [[], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), weights)
