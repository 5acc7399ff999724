"""Per-player statistics.

A player has at most one ledger row per date, so a window partitioned by player is bounded by the
number of dates rather than by league size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.config import Timeframes
from rollcall.functions.participation import held, is_host, is_winner, played
from rollcall.operators.timeframes import aggregate_by_timeframe
from rollcall.schemas import NIGHT_KEY, PLAYER_KEY

RECENT_DAYS = 91


def player_scorecard(
    totals: DataFrame, games: DataFrame, timeframes: Timeframes
) -> DataFrame:
    """Summarize replies, meals, wins, hosting and recency per player and timeframe.

    Includes everyone who was listed in or won a held game.
    """
    join_keys = ["league_id", "timeframe", "player"]
    roles = games.filter(held()).unpivot(
        NIGHT_KEY, ["winner", "venue"], "role", "player"
    )
    is_win = F.col("role") == "winner"
    role_totals = aggregate_by_timeframe(
        roles.dropna(subset="player").distinct(),
        ["player"],
        timeframes,
        win_count=lambda in_range: F.count_if(in_range & is_win),
        host_count=lambda in_range: F.count_if(in_range & ~is_win),
        last_win_date=lambda in_range: F.max(
            F.when(in_range & is_win, F.col("game_date"))
        ),
    )
    scorecards = totals.join(role_totals, join_keys, "full").filter(
        F.greatest("listed_count", "win_count") > 0
    )
    metrics = ["listed", "attendance", "decline", "no_reply", "eat", "win", "host"]
    count_cols = (
        F.zeroifnull(f"{metric}_count").alias(f"{metric}_count") for metric in metrics
    )
    return scorecards.select(
        *join_keys, *count_cols, "last_played_date", "last_win_date"
    )


def attendance_streaks(ledger: DataFrame) -> DataFrame:
    """Return each player's longest attendance streak (the earliest if tied) and current streak.

    Declining or not replying ends a streak. Games in which the player is not listed are ignored.
    """
    player_window = Window.partitionBy(*PLAYER_KEY)
    attended = F.col("attend").eqNullSafe(True)
    date_attended = F.when(attended, F.col("game_date"))
    # Each absence starts a new, possibly empty streak, so the last streak is the current one.
    streaks = (
        ledger.filter(held())
        .withColumn(
            "run_no", F.count_if(~attended).over(player_window.orderBy("game_date"))
        )
        .groupBy(*PLAYER_KEY, "run_no")
        .agg(
            F.count_if(attended).alias("length"),
            F.min(date_attended).alias("start_date"),
            F.max(date_attended).alias("end_date"),
        )
    )
    longest_streak = F.max_by(
        F.struct("start_date", "end_date"), F.struct("length", -F.col("run_no"))
    )
    player_stats = streaks.groupBy(*PLAYER_KEY).agg(
        F.max("length").alias("longest_run"),
        longest_streak.alias("best"),
        F.max_by("length", "run_no").alias("current_run"),
    )
    return player_stats.filter(F.col("longest_run") > 0).select(
        *PLAYER_KEY, "longest_run", "best.*", "current_run"
    )


def player_form_history(ledger: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Return running totals, rolling totals and games since the last win, per player and game."""
    running_window = Window.partitionBy(*PLAYER_KEY).orderBy("day")
    rolling_window = running_window.rangeBetween(1 - recent_days, 0)
    plays = ledger.filter(played()).select(
        *PLAYER_KEY,
        "game_date",
        F.unix_date("game_date").alias("day"),
        is_winner().alias("won"),
    )
    numbered = plays.withColumn(
        "games_to_date", F.row_number().over(running_window).cast("long")
    )
    latest_win = F.max(F.when(F.col("won"), F.col("games_to_date")).otherwise(0)).over(
        running_window
    )
    return numbered.select(
        *PLAYER_KEY,
        "game_date",
        "games_to_date",
        F.count_if("won").over(running_window).alias("wins_to_date"),
        F.count("*").over(rolling_window).alias("recent_games"),
        F.count_if("won").over(rolling_window).alias("recent_wins"),
        (F.col("games_to_date") - latest_win).alias("games_since_win"),
        (F.col("day") - F.lag("day").over(running_window))
        .cast("long")
        .alias("days_since_previous"),
    )


def host_advantage(ledger: DataFrame) -> DataFrame:
    """Compute home and away win rates for players who played at a venue matching their name."""
    plays = ledger.filter(played() & F.col("venue").isNotNull())
    player_stats = plays.groupBy(*PLAYER_KEY).agg(
        F.count_if(is_host()).alias("home_games"),
        F.count_if(is_host() & is_winner()).alias("home_wins"),
        F.count_if(~is_host()).alias("away_games"),
        F.count_if(~is_host() & is_winner()).alias("away_wins"),
    )
    rates = {
        f"{side}_rate": F.try_divide(f"{side}_wins", f"{side}_games")
        for side in ("home", "away")
    }
    return player_stats.filter(F.col("home_games") > 0).withColumns(rates)
