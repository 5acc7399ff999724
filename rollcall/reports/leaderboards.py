"""Attendance, meal, hosting and win leaderboards per league and timeframe.

``totals`` is the output of :func:`~rollcall.operators.totals.compute_player_totals`. ``games`` is
the output of :func:`~rollcall.operators.totals.summarize_games` or, unless noted, the ledger itself.
Entries with a zero count are omitted. Callers can pass a precomputed :func:`compute_winner_totals`
result as ``winner_totals`` to avoid rescanning the games.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.config import DEFAULTS, Timeframes
from rollcall.functions.participation import held, played
from rollcall.functions.ratios import percentage
from rollcall.functions.text import duration_label
from rollcall.operators.ranking import build_leaderboard, with_rank
from rollcall.operators.sizing import (
    fits_one_task,
    groups_fit_one_task,
    materialize_if_large,
)
from rollcall.operators.skew import with_group_totals
from rollcall.operators.timeframes import aggregate_by_timeframe, tag_periods
from rollcall.operators.totals import compute_night_totals
from rollcall.operators.venues import INSIDE, OUTSIDE, select_games_with_zone
from rollcall.schemas import LEADERBOARD_KEY, GAME_KEY, NIGHT_KEY


def attendance_count(totals: DataFrame) -> DataFrame:
    """Rank players by games played."""
    return _build_player_leaderboard(totals, "attendance_count")


def rank_period_attendance(ledger: DataFrame, periods: DataFrame) -> DataFrame:
    """Players by games played in each period of a table of custom timeframes."""
    partition_cols = ["league_id", "period_id"]
    attendance = tag_periods(ledger.filter(played()), periods)
    counts = attendance.groupBy(*partition_cols, "timeframe", "player").agg(
        F.count("*").alias("attendance_count")
    )
    return with_rank(counts, partition_cols, [F.desc("attendance_count"), "player"])


def no_reply_count(totals: DataFrame) -> DataFrame:
    """Rank players by unanswered invitations to games that were held."""
    return _build_player_leaderboard(totals, "no_reply_count")


def eat_count(totals: DataFrame) -> DataFrame:
    """Rank players by games at which they both played and ate."""
    return _build_player_leaderboard(totals, "eat_count")


def time_played(
    attendance: DataFrame, hours_per_game: int = DEFAULTS.hours_per_game
) -> DataFrame:
    """Convert the :func:`attendance_count` report to hours played and a days-and-hours label."""
    hours = F.col("attendance_count") * hours_per_game
    return attendance.select(
        *LEADERBOARD_KEY,
        "player",
        hours.alias("hours_played"),
        duration_label(hours).alias("time_played"),
        "place",
    )


def host_count(games: DataFrame, timeframes: Timeframes) -> DataFrame:
    """Rank venues by nights on which they hosted a game."""
    return _build_night_leaderboard(
        compute_night_totals(games, "venue", timeframes), "venue", "host_count"
    )


def compute_winner_totals(
    games: DataFrame, venue_lists: DataFrame, timeframes: Timeframes
) -> DataFrame:
    """Compute each winner's ``nights`` won, ``inside``/``outside`` counts and ``last_night``."""
    games_with_zone = select_games_with_zone(games, venue_lists, *GAME_KEY, "game_on")
    zone_conditions = {zone: F.col("zone") == zone for zone in (INSIDE, OUTSIDE)}
    return compute_night_totals(
        games_with_zone, "winner", timeframes, **zone_conditions
    )


def win_count(
    games: DataFrame, timeframes: Timeframes, winner_totals: DataFrame | None = None
) -> DataFrame:
    """Rank winners by nights won, whether or not they are on the roster."""
    if winner_totals is None:
        winner_totals = compute_night_totals(games, "winner", timeframes)
    return _build_night_leaderboard(winner_totals, "winner", "win_count")


def win_count_in_zone(
    games: DataFrame,
    venue_lists: DataFrame,
    zone: str,
    timeframes: Timeframes,
    winner_totals: DataFrame | None = None,
) -> DataFrame:
    """Rank winners by nights won at venues ``inside`` or ``outside`` their league's home area."""
    if winner_totals is not None:
        zone_totals = winner_totals.filter(F.col(zone) > 0).withColumn(
            "nights", F.col(zone)
        )
        return win_count(games, timeframes, zone_totals)
    games_with_zone = select_games_with_zone(games, venue_lists, *GAME_KEY, "game_on")
    return win_count(games_with_zone.filter(F.col("zone") == zone), timeframes)


def win_rate(
    totals: DataFrame,
    games: DataFrame,
    timeframes: Timeframes,
    wins: DataFrame | None = None,
) -> DataFrame:
    """Rank players by nights won as a percentage of games played.

    A winner need not have attended, so the rate can exceed 100. Pass a precomputed
    :func:`win_count` result as ``wins`` to avoid aggregating the games again.
    """
    join_keys = [*LEADERBOARD_KEY, "player"]
    players = totals.filter(F.col("attendance_count") > 0).select(
        *join_keys, "attendance_count"
    )
    if wins is None:
        wins = compute_night_totals(games, "winner", timeframes).withColumnRenamed(
            "nights", "win_count"
        )
    wins = wins.select(*LEADERBOARD_KEY, F.col("winner").alias("player"), "win_count")
    rates = (
        players.join(wins, join_keys, "left")
        .withColumn("win_count", F.zeroifnull("win_count"))
        .withColumn("win_pct", percentage("win_count", "attendance_count"))
    )
    return build_leaderboard(rates, "player", "win_pct", "attendance_count")


def avg_players_by_venue(games: DataFrame, timeframes: Timeframes) -> DataFrame:
    """Rank venues by the league's mean turnout on the nights they hosted.

    ``games`` must be a game summary. Nights with no players are excluded from the mean.
    """
    attendee_count = F.sum("yes_count").alias("seated")
    venue_attendance = materialize_if_large(
        games.filter(held()).select(*NIGHT_KEY, "venue", "yes_count")
    )
    groups_are_small = fits_one_task(venue_attendance) or groups_fit_one_task(
        venue_attendance, "game_date"
    )
    if groups_are_small:
        # Repartition by night so the per-venue and per-night sums share one shuffle.
        venue_attendance = (
            venue_attendance.repartition(*NIGHT_KEY)
            .groupBy(*NIGHT_KEY, "venue")
            .agg(attendee_count)
        )
    else:
        venue_attendance = materialize_if_large(
            venue_attendance.groupBy(*NIGHT_KEY, "venue").agg(attendee_count)
        )
    nights = with_group_totals(
        venue_attendance, NIGHT_KEY, groups_are_small, turnout=F.sum("seated")
    )
    averages = aggregate_by_timeframe(
        nights.filter(F.col("turnout") > 0),
        ["venue"],
        timeframes,
        avg_player_count=lambda in_timeframe: F.round(
            F.avg(F.when(in_timeframe, F.col("turnout"))), 1
        ),
    )
    return build_leaderboard(
        averages.dropna(subset="avg_player_count"), "venue", "avg_player_count"
    )


def _build_player_leaderboard(totals: DataFrame, metric_col: str) -> DataFrame:
    counts = totals.filter(F.col(metric_col) > 0).select(
        *LEADERBOARD_KEY, "player", metric_col
    )
    return build_leaderboard(counts, "player", metric_col)


def _build_night_leaderboard(
    night_totals: DataFrame, name_col: str, metric_col: str
) -> DataFrame:
    counts = night_totals.withColumnRenamed("nights", metric_col)
    return build_leaderboard(
        counts.select(*LEADERBOARD_KEY, name_col, metric_col), name_col, metric_col
    )
