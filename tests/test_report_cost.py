"""Tests that reports in a set reuse intermediate results and avoid unnecessary shuffles."""

from datetime import date

import pytest

from rollcall.config import DEFAULTS, Settings, Timeframe
from rollcall.operators.sizing import SINGLE_TASK_BYTES_SETTING, fits_one_task
from rollcall.operators.totals import summarize_games
from rollcall.plans import reports
from rollcall.reports.leaderboards import avg_players_by_venue
from rollcall.reports.report_set import build_report_set
from rollcall.sources.tables import read_table, read_tables
from rollcall.storage import materialize
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.events import recorded
from tests.support.tables import write_tables

INPUT_TABLES = ["game_ledger", "leagues", "venue_lists", "member_profiles"]


def test_zones_are_looked_up_once_for_all_reports(spark, odd):
    ledger_df, leagues_df, venues_df, members_df = read_tables(
        spark, odd, *INPUT_TABLES
    )
    for report_df in build_report_set(
        ledger_df, leagues_df, venues_df, members_df
    ).by_name.values():
        assert not set(report_df.inputFiles()) & set(venues_df.inputFiles())


def test_players_and_winners_are_aggregated_once_for_all_reports(spark, odd, tmp_path):
    with recorded(spark, tmp_path) as events:
        report_set = build_report_set(*read_tables(spark, odd, *INPUT_TABLES))
    assert sum("game_ledger" in plan for plan in events.plans) == 2
    for name in [
        "win_count",
        "win_count_inside",
        "win_count_outside",
        "win_rate",
        "last_played",
    ]:
        assert not set(report_set.by_name[name].inputFiles()) & set(
            report_set.games.inputFiles()
        )


def test_shared_aggregates_match_standalone_reports_with_nulls_and_duplicates(
    spark, tmp_path
):
    old_date = date(2015, 1, 1)
    game_date = date(2018, 10, 4)
    later_date = date(2018, 10, 12)
    games = [
        (old_date, "Hall", True, "Ann", True, True, "Ann"),
        (game_date, "Hall", True, "Ann", True, True, "Ann"),
        (game_date, "Hall", True, "Ann", True, True, "Ann"),
        (game_date, "Barn", True, "Bo", True, None, "Ann"),
        (game_date, None, True, None, True, False, "Bo"),
        (later_date, "Barn", True, "Bo", None, None, None),
        (later_date, "Hall", None, "Cy", True, True, "Cy"),
        (None, "Barn", True, "Bo", True, True, "Bo"),
    ]
    tables = write_tables(
        tmp_path,
        game_ledger=[(league_id, *game) for league_id in (1, None) for game in games],
        leagues=[(1, "Club", "Ann", "Bo", "Hall")],
        venue_lists=[(1, "outside", "Barn")],
    )
    settings = Settings(
        custom_timeframes=(Timeframe("Ever"), Timeframe("Early", None, later_date))
    )
    reports_by_name = build_report_set(
        *read_tables(spark, tables, *INPUT_TABLES), settings
    ).by_name
    player_reports = [
        "attendance_count",
        "no_reply_count",
        "eat_count",
        "last_played",
        "co_attendance",
    ]
    for name in [
        *player_reports,
        "win_count",
        "win_count_inside",
        "win_count_outside",
        "win_rate",
    ]:
        standalone_rows = collect_sorted_rows(
            getattr(reports, name)(spark, tables, settings)
        )
        assert standalone_rows
        assert collect_sorted_rows(reports_by_name[name]) == standalone_rows


def test_avg_players_by_venue_avoids_join_for_small_game_nights(
    spark, stored, tmp_path, configure
):
    configure(SINGLE_TASK_BYTES_SETTING, "10000")
    games_df = materialize(summarize_games(read_table(spark, stored, "game_ledger")))
    with recorded(spark, tmp_path) as events:
        averages_df = avg_players_by_venue(games_df, DEFAULTS.timeframes)
    assert not fits_one_task(games_df)
    assert not any("_lookup_game_date" in plan for plan in events.plans)
    assert_matches_sql(averages_df, stored, reports.AVG_PLAYERS_BY_VENUE_SQL)
