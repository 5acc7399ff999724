"""Per-player and per-game ledger aggregates shared by most reports.

A job that runs many reports materializes each aggregate once. For a single report they stay lazy,
and Spark prunes the unused measures.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.config import Timeframes
from rollcall.functions.dates import date_bitmap_position
from rollcall.functions.participation import (
    ate,
    declined,
    held,
    is_winner,
    no_reply,
    played,
)
from rollcall.operators.timeframes import aggregate_by_timeframe
from rollcall.schemas import LEADERBOARD_KEY, NIGHT_KEY


def aggregate_player_blocks(ledger: DataFrame, timeframes: Timeframes) -> DataFrame:
    """Pre-aggregate for :func:`compute_player_totals` and :func:`compute_attendance_bitmaps`.

    Reads the ledger once and returns one row per league, timeframe, player and date ``block`` in
    which the player was listed.
    """
    blocks = _aggregate_by_block(
        ledger.filter(held()), timeframes, **_player_measures()
    )
    return blocks.filter(F.col("listed_count") > 0)


def compute_player_totals(
    ledger: DataFrame, timeframes: Timeframes, blocks: DataFrame | None = None
) -> DataFrame:
    """Compute reply counts, meal counts and last played date per league, timeframe and player.

    Only held games count. A player has zero counts in a timeframe in which they were never listed.
    Pass the output of :func:`aggregate_player_blocks` as ``blocks`` to avoid rescanning the ledger;
    the all-zero rows are then omitted.
    """
    measures = _player_measures()
    if blocks is None:
        return aggregate_by_timeframe(
            ledger.filter(held()), ["player"], timeframes, **measures
        )
    date_column = "last_played_date"
    counts = (F.sum(name).alias(name) for name in measures if name != date_column)
    return blocks.groupBy(*LEADERBOARD_KEY, "player").agg(
        *counts, F.max(date_column).alias(date_column)
    )


def compute_attendance_bitmaps(
    ledger: DataFrame, timeframes: Timeframes, blocks: DataFrame | None = None
) -> DataFrame:
    """Compute a bitmap of ``nights`` played per league, timeframe, player and date ``block``.

    Pass the output of :func:`aggregate_player_blocks` as ``blocks`` to avoid rescanning the ledger.
    """
    if blocks is None:
        blocks = _aggregate_by_block(ledger.filter(played()), timeframes)
    return blocks.select(*LEADERBOARD_KEY, "player", "block", "nights").filter(
        F.col("nights").isNotNull()
    )


def summarize_games(ledger: DataFrame) -> DataFrame:
    """Return one row per game, held or cancelled, with its reply and meal counts."""
    attend = F.col("attend")
    return ledger.groupBy(*NIGHT_KEY, "venue", "game_on", "winner").agg(
        F.count("*").alias("listed_count"),
        F.count_if(attend).alias("yes_count"),
        F.count_if(~attend).alias("no_count"),
        F.count_if(attend.isNull()).alias("no_reply_count"),
        F.count_if(attend & F.col("eat")).alias("meal_count"),
        (F.count_if(attend & is_winner()) > 0).alias("winner_attended"),
    )


def compute_night_totals(
    games: DataFrame, name_column: str, timeframes: Timeframes, **conditions: Column
) -> DataFrame:
    """Count the ``nights`` with a held game per venue or winner, and find the latest one.

    ``games`` is a ledger or the output of :func:`summarize_games`, grouped here by ``name_column``.
    Null names form their own group. A name with no such night in a timeframe has no row.
    Each entry in ``conditions`` adds a count of the nights with a game that satisfies it.
    """
    flagged = (
        games.filter(held())
        .withColumns(conditions)
        .select(*NIGHT_KEY, name_column, *conditions)
    )
    flag_exprs = [F.bool_or(flag).alias(flag) for flag in conditions]
    totals = aggregate_by_timeframe(
        (
            flagged.groupBy(*NIGHT_KEY, name_column).agg(*flag_exprs)
            if flag_exprs
            else flagged.distinct()
        ),
        [name_column],
        timeframes,
        nights=F.count_if,
        last_night=lambda in_range: F.max(F.when(in_range, F.col("game_date"))),
        **{
            flag: lambda in_range, flag=flag: F.count_if(in_range & F.col(flag))
            for flag in conditions
        },
    )
    return totals.filter(F.col("nights") > 0)


def _player_measures() -> dict[str, Callable[[Column], Column]]:
    return {
        "listed_count": F.count_if,
        "attendance_count": lambda in_range: F.count_if(in_range & played()),
        "decline_count": lambda in_range: F.count_if(in_range & declined()),
        "no_reply_count": lambda in_range: F.count_if(in_range & no_reply()),
        "eat_count": lambda in_range: F.count_if(in_range & ate()),
        "last_played_date": lambda in_range: F.max(
            F.when(in_range & played(), F.col("game_date"))
        ),
    }


def _aggregate_by_block(
    rows: DataFrame, timeframes: Timeframes, **measures: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate the ``nights`` bitmap and any ``measures`` per timeframe, player and date block."""
    block, bit = date_bitmap_position("game_date")
    return aggregate_by_timeframe(
        rows.withColumns({"block": block, "bit": bit}),
        ["player", "block"],
        timeframes,
        nights=lambda in_range: F.bit_or(F.when(in_range & played(), F.col("bit"))),
        **measures,
    )
