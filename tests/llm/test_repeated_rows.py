"""Test skew handling: duplicates that dominate a table must not all go to one task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollcall.llm.frames import (
    range_partition,
    with_row_key,
    deduplicate_by_row_key,
    with_prefix_sum,
)
from rollcall.llm.mixing import apply_mix, plan_mix
from tests.support.compare import collect_sorted_rows

ROWS, DISTINCT = 4000, 400


@pytest.fixture
def docs(spark, configure):
    """Create a skewed DataFrame where 90% of rows have a null ID and differ only in ``origin``."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(0, ROWS, 1, 8).selectExpr(
        "IF(id % 10 = 0, id, NULL) AS doc_id",
        "'a b c' AS text",
        "'web' AS source",
        "id AS origin",
    )


def test_range_partition_spreads_ties_and_preserves_order(docs):
    partitioned = range_partition(docs, ["doc_id"], 4).withColumn(
        "range", F.spark_partition_id()
    )

    assignments = collect_sorted_rows(partitioned.fillna(-1), "range", "doc_id")

    assert (
        max(Counter(partition_id for partition_id, _ in assignments).values())
        < ROWS / 2
    )
    assert [doc_id for _, doc_id in assignments] == sorted(
        doc_id for _, doc_id in assignments
    )


def test_prefix_sums_accumulate_across_ties(docs):
    summed = with_prefix_sum(docs, ["source"], ["doc_id"], F.lit(2), "before")
    assert collect_sorted_rows(summed, "before") == [(2 * n,) for n in range(ROWS)]


def test_duplicates_are_dropped_before_shuffle(docs, capsys):
    deduplicated = deduplicate_by_row_key(with_row_key(docs), with_row_key(docs))
    deduplicated.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out
    assert deduplicated.count() == DISTINCT + 1


def test_mix_distributes_copies_evenly_across_duplicates(docs):
    mixed = apply_mix(docs, plan_mix(docs, [1], volume=1.5))

    copy_counts = Counter(collect_sorted_rows(mixed, "origin"))

    assert Counter(copy_counts.values()) == {1: ROWS / 2, 2: ROWS / 2}
