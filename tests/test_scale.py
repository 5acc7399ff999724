"""Tests that large-league code paths return the same results and that query plans are scalable."""

import io
import random
import re
from contextlib import redirect_stdout
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rollcall.analytics.circles import player_circles
from rollcall.analytics.head_to_head import head_to_head
from rollcall.models.odds import winner_odds
from rollcall.models.strength import player_strength
from rollcall.operators.merging import BatchKeyFilter
from rollcall.operators.ranking import with_rank
from rollcall.operators.sizing import SINGLE_TASK_BYTES_SETTING, fits_one_task
from rollcall.operators.skew import with_group_totals
from rollcall.plans import models, players
from rollcall.schemas import LEDGER_KEY
from rollcall.sources.tables import read_table
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.support.events import recorded
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.queries import QUERIES, SQL_BY_QUERY
from tests.support.tables import create_dataframe

SIZE_DEPENDENT_QUERIES = [
    *(name for name, sql in SQL_BY_QUERY.items() if "AS place" in sql),
    *["staged_load_quarantine", "ledger_upsert", "alias_resolution", "player_strength"],
    *["member_directory", "season_champions"],
]
PYTHON_UDF_QUERIES = {"duplicate_workbooks", "player_circles", "player_strength"}


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_path_matches_reference_sql(spark, odd, name):
    assert_matches_sql(QUERIES[name](spark, odd), odd, SQL_BY_QUERY[name])


@pytest.mark.usefixtures("as_if_large")
def test_large_group_is_ranked_across_multiple_tasks(spark):
    num_rows = 600_000
    df = spark.range(num_rows).select(F.lit(None).cast("long").alias("league_id"), "id")
    ranked_df = with_rank(df, ["league_id"], [F.desc("id")])
    assert len(ranked_df.inputFiles()) > 1
    assert ranked_df.where(F.col("place") == num_rows - F.col("id")).count() == num_rows


@pytest.mark.usefixtures("as_if_large")
def test_group_totals_use_skew_join_for_hot_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    skewed_key = F.when(F.col("id") % 3 > 0, F.col("id")).alias("league_id")
    df = spark.range(300_000).select(skewed_key, F.xxhash64("id").alias("player"))

    totals_df = with_group_totals(df, ["league_id"], size=F.count("*"))
    summary_df = totals_df.groupBy("size").agg(F.count("*"), F.max("player"))

    assert sorted(row[:2] for row in summary_df.collect()) == [
        (1, 200_000),
        (100_000, 100_000),
    ]
    assert "skew=true" in get_query_plan(summary_df)


@pytest.mark.usefixtures("as_if_large")
def test_batch_key_filter_broadcasts_only_small_batches(spark, odd, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    ledger_df = read_table(spark, odd, "game_ledger")
    batch = generate_edge_case_tables(seed=8)["game_ledger"]
    changes_df = create_dataframe(spark, "game_ledger", batch)
    broadcast_df = BatchKeyFilter(changes_df, LEDGER_KEY, small_batch=len(batch))(
        ledger_df
    )
    shuffled_df = BatchKeyFilter(changes_df, LEDGER_KEY, small_batch=len(batch) - 1)(
        ledger_df
    )
    assert "Broadcast" in get_query_plan(broadcast_df)
    assert "Broadcast" not in get_query_plan(shuffled_df)
    assert (
        collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(shuffled_df)
        == collect_sorted_rows(
            ledger_df.join(changes_df, LEDGER_KEY, "semi"), *ledger_df.columns
        )
    )


def test_only_oversized_groups_are_ranked_in_slices(spark, stored, configure):
    configure(SINGLE_TASK_BYTES_SETTING, "1600")
    leaderboard_df = QUERIES["attendance_count"](spark, stored)
    assert "row_number" in get_query_plan(leaderboard_df)
    assert "_slice" in get_query_plan(leaderboard_df)
    assert_matches_sql(leaderboard_df, stored, SQL_BY_QUERY["attendance_count"])
    configure(SINGLE_TASK_BYTES_SETTING, "100000")
    assert "_slice" not in get_query_plan(QUERIES["attendance_count"](spark, stored))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if "output" in query.__annotations__],
)
def test_job_plans_avoid_unscalable_operators_on_large_input(
    spark, odd, tmp_path, name
):
    with recorded(spark, tmp_path) as events:
        QUERIES[name](spark, odd)
    assert events.plans
    for plan in events.plans:
        assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
        assert not re.search(
            r"windowspecdefinition\([^,]* (ASC|DESC)|windowspecdefinition\(spec", plan
        )


@pytest.mark.parametrize("name", ["check_attend", "check_eat", "check_game_on"])
def test_audit_uses_predicate_pushdown(spark, stored, name):
    assert re.search(
        r"PushedFilters: .*Not\(In\(", get_query_plan(QUERIES[name](spark, stored))
    )


def test_input_of_unknown_size_is_treated_as_large(spark, odd):
    ledger_df = read_table(spark, odd, "game_ledger")
    no_stats_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "league_id BIGINT"
    )
    assert fits_one_task(ledger_df)
    assert not fits_one_task(ledger_df.join(no_stats_df, "league_id"))


@pytest.mark.parametrize("small_league", [0, 35])
def test_tiled_head_to_head_matches_reference_sql(spark, odd, small_league):
    matchups_df = head_to_head(
        read_table(spark, odd, "game_ledger"), small_league, tile_size=2
    )
    assert_matches_sql(matchups_df, odd, players.HEAD_TO_HEAD_SQL)


@pytest.mark.usefixtures("as_if_large")
def test_join_based_player_circles_match_reference_sql(spark, tables):
    circles_df = player_circles(
        read_table(spark, tables, "game_ledger"), small_league=35
    )
    assert_matches_sql(circles_df, tables, players.PLAYER_CIRCLES_SQL)


@pytest.mark.parametrize("small_league", [0, 10_000])
def test_long_player_chain_forms_single_connected_component(spark, small_league):
    names = [f"player {n:03d}" for n in range(300)]
    random.Random(5).shuffle(names)
    rows = [
        (1, date(2018, 1, 4) + timedelta(n), None, True, player, True)
        for n in range(len(names) - 1)
        for player in names[n : n + 2]
    ]
    circles_df = player_circles(
        create_dataframe(spark, "game_ledger", rows), small_league
    )
    assert collect_sorted_rows(circles_df) == [
        (1, name, "player 000", 300) for name in sorted(names)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_join_based_winner_odds_match_default_path(spark, stored):
    ledger_df = read_table(spark, stored, "game_ledger")
    assert_same_rows(
        collect_sorted_rows(winner_odds(ledger_df, small_league=500)),
        collect_sorted_rows(winner_odds(ledger_df)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_join_based_player_strength_matches_reference_sql(spark, stored):
    ratings_df = player_strength(
        read_table(spark, stored, "game_ledger"), small_league=500
    )
    assert_matches_sql(ratings_df, stored, models.PLAYER_STRENGTH_SQL)


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if "output" not in query.__annotations__],
)
def test_query_plan_avoids_unscalable_operators(spark, stored, name):
    plan = get_query_plan(QUERIES[name](spark, stored))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan)
    assert bool(re.search("InArrow|InPandas|EvalPython", plan)) == (
        name in PYTHON_UDF_QUERIES
    )


def test_leaderboard_uses_predicate_pushdown_and_column_pruning(spark, stored):
    plan = get_query_plan(QUERIES["attendance_count"](spark, stored))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    columns = re.findall(r"(\w+):", read_schema)
    assert columns == ["league_id", "game_date", "game_on", "player", "attend"]
    assert "EqualTo(game_on,true), EqualTo(attend,true)" in plan
