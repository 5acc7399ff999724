"""Tests for win streak detection."""

from datetime import date, timedelta
from itertools import groupby, product
from operator import itemgetter

import pytest

from rollcall.reports.streaks import (
    find_current_streaks,
    get_night_winners,
    find_win_streaks,
)
from tests.support.compare import sort_rows, collect_sorted_rows

WINS_SCHEMA = "league_id BIGINT, game_date DATE, winner STRING"


def week(offset):
    """Return the Friday at the given week offset. The weekday does not affect streaks."""
    return date(2016, 1, 1) + timedelta(weeks=offset)


def build_win_rows(nights, league_id=1):
    return [
        (league_id, week(n), winner)
        for n, winners in enumerate(nights)
        for winner in winners
    ]


@pytest.mark.parametrize(
    ("nights", "max_gap_days", "expected"),
    [
        pytest.param("ABCBD", None, [], id="no repeat"),
        pytest.param("ACBBD", None, [("B", 2, 3)], id="in the middle"),
        pytest.param("ACBDD", None, [("D", 3, 4)], id="at the end"),
        pytest.param("AABBD", None, [("A", 0, 1), ("B", 2, 3)], id="two runs"),
        pytest.param("ABBBD", None, [("B", 1, 3)], id="three wins are one run"),
        pytest.param("ABBBD", 7, [("B", 1, 3)], id="a week apart is no gap"),
        pytest.param(["A", "", "A", "", "A"], None, [("A", 0, 4)], id="gaps ignored"),
        pytest.param(["A", "", "A", "", "A"], 7, [], id="gaps end a run"),
        pytest.param(
            ["A", "AB", "B"], None, [("A", 0, 1), ("B", 1, 2)], id="shared night"
        ),
        pytest.param(["B", "ABC", "B"], None, [], id="others in between"),
    ],
)
def test_finds_expected_win_streaks(spark, nights, max_gap_days, expected):
    wins_df = spark.createDataFrame(build_win_rows(nights)[::-1] * 2, WINS_SCHEMA)
    actual = collect_sorted_rows(
        find_win_streaks(wins_df, max_gap_days), "winner", "start_date", "end_date"
    )
    assert actual == [
        (winner, week(start), week(end)) for winner, start, end in expected
    ]


def test_streaks_match_brute_force_for_all_four_night_three_player_histories(spark):
    rows, streaks, current_streaks = [], [], {}
    histories = product(["", "A", "B", "C", "AB", "AC", "BC", "ABC"], repeat=4)
    for league_id, nights in enumerate(histories):
        rows += build_win_rows(nights, league_id)
        for winner, streak_rows in groupby(
            build_win_rows(nights, league_id), itemgetter(2)
        ):
            dates = [game_date for _, game_date, _ in streak_rows]
            current_streaks[league_id] = (
                league_id,
                winner,
                dates[0],
                dates[-1],
                len(dates),
            )
            streaks.append(current_streaks[league_id])
    wins_df = spark.createDataFrame(rows, WINS_SCHEMA)
    assert collect_sorted_rows(find_win_streaks(wins_df)) == sort_rows(
        streak for streak in streaks if streak[-1] > 1
    )
    assert collect_sorted_rows(
        find_current_streaks(get_night_winners(wins_df))
    ) == sort_rows(current_streaks.values())
