"""Tests for the standard reports against hand-computed results on a small ledger."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rollcall import Settings
from rollcall.operators.audits import missing_weeks
from rollcall.operators.totals import summarize_games, compute_player_totals
from rollcall.reports import leaderboards, streaks
from rollcall.reports.report_set import build_report_set
from tests.support.compare import collect_sorted_rows
from tests.support.tables import create_dataframe

TIMEFRAMES = Settings().timeframes

# (game_date, venue, game_on, winner, attend/eat flags for players A, B and C); "-" means no reply.
GAMES = [
    ("2017-09-07", "Home", True, "A", "YY YN --"),
    ("2018-08-30", "Away", True, "B", "YY YY NY"),
    ("2018-09-06", "Home", True, "B", "YN Y- YY"),
    ("2018-09-13", "Home", True, "A", "YY N- --"),
    ("2018-09-20", None, False, None, "YY -- N-"),
    ("2018-09-27", None, True, "A", "Y- YY --"),
    ("2018-10-11", "Away", True, "D", "YN N- N-"),
]

# Expected rows per report in rank order, formatted as: current year | previous year | all data.
EXPECTED_REPORTS = {
    "attendance_count": "A 3, B 1 | A 2, B 2, C 1 | A 6, B 4, C 1",
    "host_count": "None 1, Away 1, Home 1 | Away 1, Home 1 | Home 3, Away 2, None 1",
    "win_count": "A 2, D 1 | B 2 | A 3, B 2, D 1",
    "win_count_outside": "D 1 | B 1 | B 1, D 1",
    "win_count_inside": "A 2 | B 1 | A 3, B 1",
    "win_rate": (
        "A 3 2 66.7, B 1 0 0.0 | B 2 2 100.0, A 2 0 0.0, C 1 0 0.0"
        " | A 6 3 50.0, B 4 2 50.0, C 1 0 0.0"
    ),
    "time_played": (
        "A 12 12 hours, B 4 4 hours | A 8 8 hours, B 8 8 hours, C 4 4 hours"
        " | A 24 1 days, B 16 16 hours, C 4 4 hours"
    ),
    "no_reply_count": "C 2 |  | C 3",
    "eat_count": "A 1, B 1 | A 1, B 1, C 1 | A 3, B 2, C 1",
    "avg_players_by_venue": (
        "None 2.0, Away 1.0, Home 1.0 | Home 3.0, Away 2.0 | None 2.0, Home 2.0, Away 1.5"
    ),
    "games_held_share": "4 3 1 75.0 25.0 | 2 2 0 100.0 0.0 | 7 6 1 85.7 14.3",
    "zone_share": "3 2 1 66.7 33.3 | 2 1 1 50.0 50.0 | 6 4 2 66.7 33.3",
    "co_attendance": "A 3, B 3 | A 6, B 6, C 3 | A 12, B 12, C 3",
    "venue_exposure": "A 2 | A 2, B 2, C 2 | A 6, B 4, C 2",
    "co_attendance_second": "A 15, B 5 | A 10, B 10, C 5 | A 30, B 20, C 5",
    "last_played": (
        "B 2018-09-27 14 2.0, A 2018-10-11 0 0.0"
        " | A 2018-09-06 0 0.0, B 2018-09-06 0 0.0, C 2018-09-06 0 0.0"
        " | C 2018-09-06 35 5.0, B 2018-09-27 14 2.0, A 2018-10-11 0 0.0"
    ),
}


def create_ledger(spark, games):
    flags = {"Y": True, "N": False, "-": None}
    rows = [
        (
            1,
            date.fromisoformat(iso_date),
            venue,
            game_on,
            player,
            flags[attend],
            flags[eat],
            winner,
        )
        for iso_date, venue, game_on, winner, replies in games
        for player, (attend, eat) in zip("ABC", replies.split())
    ]
    return create_dataframe(spark, "game_ledger", rows)


def collect_all_data_rows(report_df, *columns):
    return collect_sorted_rows(
        report_df.filter(F.col("timeframe") == "All Data"), *columns
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return create_ledger(spark, GAMES)


@pytest.fixture(scope="module")
def inputs(spark, ledger):
    return (
        ledger,
        create_dataframe(spark, "leagues", [(1, "League", "B", "A", "Home")]),
        create_dataframe(spark, "venue_lists", [(1, "outside", "Away")]),
        create_dataframe(spark, "member_profiles", []),
    )


@pytest.fixture(scope="module")
def reports(inputs):
    return build_report_set(*inputs).by_name


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_has_expected_values_and_order(reports, name):
    rows = sorted(reports[name].collect(), key=lambda row: row.asDict().get("place", 0))
    columns = reports[name].drop("league_id", "timeframe", "place").columns
    sections = [
        [
            " ".join(str(row[column]) for column in columns)
            for row in rows
            if row.timeframe == label
        ]
        for label in ("Current Year", "Previous Year", "All Data")
    ]
    assert " | ".join(map(", ".join, sections)) == EXPECTED_REPORTS[name]


def test_export_repeats_rows_per_timeframe(reports):
    counts = collect_sorted_rows(reports["raw_export"].groupBy("timeframe").count())
    assert counts == [("All Data", 21), ("Current Year", 12), ("Previous Year", 6)]


def test_last_win_ranks_winners_by_recency(reports):
    actual = collect_sorted_rows(reports["last_win"], "place", "winner", "days_since")
    assert actual == [(1, "D", 0), (2, "A", 14), (3, "B", 35)]


def test_streak_weeks_span_a_cancelled_game(ledger):
    actual = collect_sorted_rows(
        streaks.streak_report(ledger), "winner", "wins", "weeks"
    )
    assert actual == [("A", 2, 3), ("B", 2, 2)]


def test_cancelled_game_is_not_a_missing_week(ledger):
    gaps = collect_sorted_rows(missing_weeks(ledger), "game_date")
    assert len(gaps) == 51
    assert gaps[-2:] == [(date(2018, 8, 23),), (date(2018, 10, 4),)]


def test_venue_exposure_includes_caption_prefix_and_suffix(inputs):
    settings = Settings(captions={"venue_exposure": ("has rung the bell", "times")})
    captioned_df = build_report_set(*inputs, settings).by_name["venue_exposure"]
    assert collect_all_data_rows(captioned_df)[0] == (
        1,
        "All Data",
        "A",
        "has rung the bell",
        6,
        "times",
        1,
    )


def test_win_rate_can_exceed_100_percent_for_absent_winner(spark):
    games = [
        ("2018-09-13", None, True, "A", "YY YY"),
        ("2018-09-20", None, True, "A", "NN YY"),
    ]
    ledger = create_ledger(spark, games)
    rates_df = leaderboards.win_rate(
        compute_player_totals(ledger, TIMEFRAMES), ledger, TIMEFRAMES
    )
    assert collect_all_data_rows(rates_df, "player", "win_pct") == [
        ("A", 200.0),
        ("B", 0.0),
    ]
