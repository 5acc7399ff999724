"""Tests that standings history shuffles small seasons once and splits large ones across tasks."""

from datetime import date, timedelta

import pytest

from rollcall.analytics.history import standings_history
from rollcall.operators.sizing import SINGLE_TASK_BYTES_SETTING
from rollcall.plans.seasons import STANDINGS_BACKFILL_SQL
from rollcall.storage import materialize
from tests.support.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.support.events import recorded
from tests.support.tables import create_dataframe, write_tables

START_DATE = date(2018, 9, 13)


def week(week_offset):
    return START_DATE + timedelta(weeks=week_offset)


def season(league_id, player_count):
    """Build ledger rows for 20 weekly games, with each player attending every fourth game."""
    return [
        (
            league_id,
            week(n),
            None,
            True,
            f"P{player}",
            (player + n) % 4 == 0,
            None,
            f"P{n % 7}",
        )
        for n in range(20)
        for player in range(player_count)
    ]


def create_ledger_without_stats(spark, rows):
    """Create a ledger DataFrame with no size statistics, so it is treated as large."""
    ledger_df = create_dataframe(spark, "game_ledger", rows)
    return spark.createDataFrame(ledger_df.rdd, ledger_df.schema)


def test_small_seasons_are_shuffled_before_row_expansion(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    ledger_rows = [row for league_id in range(10) for row in season(league_id, 40)]
    tables = write_tables(tmp_path / "tables", game_ledger=ledger_rows)
    with recorded(spark, tmp_path) as events:
        history_df = materialize(
            standings_history(
                create_ledger_without_stats(spark, ledger_rows), START_DATE
            )
        )
    assert events.shuffled_rows < history_df.count() / 2
    assert_matches_sql(history_df, tables, STANDINGS_BACKFILL_SQL)


def test_large_season_is_partitioned_across_tasks(spark, tmp_path, configure):
    configure(SINGLE_TASK_BYTES_SETTING, "256000")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ledger_rows = season(1, 400) + season(2, 8)
    tables = write_tables(tmp_path / "tables", game_ledger=ledger_rows)
    with recorded(spark, tmp_path) as events:
        history_df = materialize(
            standings_history(
                create_ledger_without_stats(spark, ledger_rows), START_DATE
            )
        )
    files_df = (
        history_df.filter("league_id = 1").selectExpr("input_file_name()").distinct()
    )
    assert files_df.count() > 1
    assert events.most_rows_fetched < history_df.count() * 0.6
    assert_matches_sql(history_df, tables, STANDINGS_BACKFILL_SQL)


@pytest.mark.parametrize("task_bytes", ["-1", "1000000"])
def test_handles_nulls_and_duplicate_rows(spark, configure, task_bytes):
    configure(SINGLE_TASK_BYTES_SETTING, task_bytes)
    games = [
        (week(0), None, True, "Ann", True, None, "Ann"),
        (week(0), None, True, "Ann", True, None, "Ann"),
        (week(1), None, True, None, True, None, None),
        (week(2), None, True, "Bo", None, None, None),
        (week(3), None, None, "Bo", True, None, "Bo"),
        (None, None, True, "Bo", True, None, "Bo"),
    ]
    ledger_df = create_ledger_without_stats(
        spark, [(league_id, *game) for league_id in (1, None) for game in games]
    )
    assert collect_sorted_rows(
        standings_history(ledger_df, START_DATE).drop("season")
    ) == sort_rows(
        [
            (1, week(0), "Ann", 2, 1, 50.0, 1, None),
            (1, week(1), "Ann", 2, 1, 50.0, 1, 1),
            (1, week(1), None, 1, 0, 0.0, 2, None),
            (1, week(2), "Ann", 2, 1, 50.0, 1, 1),
            (1, week(2), None, 1, 0, 0.0, 2, 2),
            (None, week(0), "Ann", 2, 0, 0.0, 1, None),
            (None, week(1), "Ann", 2, 0, 0.0, 1, 1),
            (None, week(1), None, 1, 0, 0.0, 2, None),
            (None, week(2), "Ann", 2, 0, 0.0, 1, 1),
            (None, week(2), None, 1, 0, 0.0, 2, 2),
        ]
    )
