"""Streaks of consecutive wins.

A league's wins are its distinct (date, winner) pairs, ordered by date and then winner. A winner
appears at most once per date, so only a night's first winner can extend an existing streak and only
its last winner can have a streak continue into the next night. Each night is therefore aggregated
to those two names before sorting, so a window partition has one row per date regardless of how
many games the league plays.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.config import ALL_DATA
from rollcall.functions.dates import days_between, weeks_spanned
from rollcall.schemas import NIGHT_KEY


def get_night_winners(wins: DataFrame) -> DataFrame:
    """Return the first and last winner by name for each night with a winner. Supports streaming."""
    valid_wins = wins.filter(
        F.col("winner").isNotNull() & F.col("game_date").isNotNull()
    )
    return valid_wins.groupBy(*NIGHT_KEY).agg(
        F.min("winner").alias("first_winner"), F.max("winner").alias("last_winner")
    )


def find_win_streaks(wins: DataFrame, max_gap_days: int | None = None) -> DataFrame:
    """Return maximal streaks of two or more wins, with winner, start and end date and win count.

    ``wins`` must have ``league_id``, ``game_date`` and ``winner``; it may be unsorted and contain
    duplicates. A gap between dates ends a streak only if it exceeds ``max_gap_days``.
    """
    nights = _with_runs(get_night_winners(wins), max_gap_days)
    date_window = Window.partitionBy("league_id").orderBy("game_date")
    # Use the previous night's start date, as another winner on this night may start a new streak.
    prev_start_date = F.lag("start_date").over(date_window)
    continuations = nights.withColumn("start_date", prev_start_date).filter("continues")
    return continuations.groupBy(
        "league_id", F.col("first_winner").alias("winner"), "start_date"
    ).agg(F.max("game_date").alias("end_date"), (F.count("*") + 1).alias("wins"))


def streak_report(games: DataFrame) -> DataFrame:
    """Return win streaks across all dates, with the number of calendar ``weeks`` each spans."""
    return find_win_streaks(games).select(
        "league_id",
        F.lit(ALL_DATA).alias("timeframe"),
        "start_date",
        "end_date",
        "winner",
        "wins",
        weeks_spanned("start_date", "end_date").alias("weeks"),
    )


def find_current_streaks(night_winners: DataFrame) -> DataFrame:
    """Return each league's latest winner and their current streak, which may be a single win.

    ``night_winners`` is the output of :func:`get_night_winners`.
    """
    streaks = (
        _with_runs(night_winners)
        .groupBy("league_id", F.col("last_winner").alias("winner"), "start_date")
        .agg(F.max("game_date").alias("end_date"), F.count("*").alias("wins"))
    )
    latest_streak = F.max_by(
        F.struct("winner", "start_date", "end_date", "wins"), "end_date"
    )
    return (
        streaks.groupBy("league_id")
        .agg(latest_streak.alias("run"))
        .select("league_id", "run.*")
    )


def _with_runs(night_winners: DataFrame, max_gap_days: int | None = None) -> DataFrame:
    """Add streak columns to each night.

    ``continues`` is true if the night's first winner extends a streak. ``start_date`` is the date
    on which its last winner's streak began.
    """
    date_window = Window.partitionBy("league_id").orderBy("game_date")
    continues_streak = F.col("first_winner").eqNullSafe(
        F.lag("last_winner").over(date_window)
    )
    if max_gap_days is not None:
        continues_streak &= (
            days_between(F.lag("game_date").over(date_window), "game_date")
            <= max_gap_days
        )
    starts_streak = ~F.col("continues") | (
        F.col("first_winner") != F.col("last_winner")
    )
    start_date = F.max(F.when(starts_streak, F.col("game_date"))).over(date_window)
    return night_winners.withColumn("continues", continues_streak).withColumn(
        "start_date", start_date
    )
