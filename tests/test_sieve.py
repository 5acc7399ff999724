"""Tests that prefiltering avoids a full-table shuffle when a batch is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from rollcall.operators.merging import BatchKeyFilter
from rollcall.operators.sieve import anti_join_keys
from rollcall.plans import loading
from rollcall.sinks.releases import new_release
from tests.support.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.support.events import recorded

KEY_COLUMNS = ["league_id", "week", "player"]


@pytest.fixture(autouse=True)
def large_on_both_sides(as_if_large, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def seats(spark, start, end, value):
    return spark.range(start, end).selectExpr(
        "id % 10 AS league_id",
        "id DIV 100 AS week",
        "id AS player",
        f"'{value}' AS value",
    )


def test_read_after_upsert_shuffles_only_candidate_rows(spark, output, tmp_path):
    with new_release(spark, output) as release:
        release.write("seats", seats(spark, 0, 20_000, "old"))
        release.upsert("seats", seats(spark, 19_950, 20_200, "new"), KEY_COLUMNS)
    with recorded(spark, tmp_path) as events:
        merged_rows = collect_sorted_rows(release.read("seats"), "player", "value")
    assert merged_rows == sort_rows(
        [(n, "old" if n < 19_950 else "new") for n in range(20_200)]
    )
    assert events.shuffled_rows < 1000


def test_large_batch_lookup_shuffles_only_candidate_rows(spark, tmp_path):
    batch_df = seats(spark, 0, 50, "new").union(seats(spark, 19_950, 20_200, "new"))
    key_filter = BatchKeyFilter(batch_df, KEY_COLUMNS, small_batch=0)
    with recorded(spark, tmp_path) as events:
        candidates_df = key_filter.at_least(seats(spark, 0, 20_000, "old"))
        matched_rows = collect_sorted_rows(
            candidates_df.join(batch_df, KEY_COLUMNS), "player"
        )
    assert matched_rows == sort_rows(
        [(n,) for n in [*range(50), *range(19_950, 20_000)]]
    )
    assert events.shuffled_rows < 1000


def test_anti_join_handles_nulls_duplicates_and_narrower_key_types(spark):
    df = spark.createDataFrame(
        [(None, 1), (1, None), (2, 2), (3, 3), (3, 3)], "a long, b long"
    )
    keys_df = spark.createDataFrame([(None, 1), (2, 2), (2, 2)], "a int, b int")
    assert collect_sorted_rows(anti_join_keys(df, keys_df, ["a", "b"])) == [
        (1, None),
        (3, 3),
        (3, 3),
    ]
    assert collect_sorted_rows(
        anti_join_keys(df, keys_df.filter(F.lit(False)), ["a", "b"])
    ) == collect_sorted_rows(df)


def test_prefiltered_upsert_matches_reference_sql(spark, odd):
    assert_matches_sql(
        loading.ledger_upsert(spark, odd), odd, loading.LEDGER_UPSERT_SQL
    )
