"""Results by season. A season is identified by the year in which it starts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.config import DEFAULTS, Settings
from rollcall.functions.dates import season_of, in_timeframe
from rollcall.functions.participation import ate, held, no_reply, played
from rollcall.operators.ranking import with_rank
from rollcall.operators.sizing import materialize_if_large
from rollcall.operators.skew import join_lookup
from rollcall.schemas import NIGHT_KEY, PLAYER_KEY

SEASON_KEY = ["league_id", "season"]


def season_attendance(
    ledger: DataFrame, season_start: date = DEFAULTS.season_start
) -> DataFrame:
    """Aggregate games, meals, non-replies and last played date per season and listed player.

    Supports both batch and streaming DataFrames.
    """
    held_rows = ledger.filter(held()).withColumn("season", season_of(season_start))
    return held_rows.groupBy(*SEASON_KEY, "player").agg(
        F.count_if(played()).alias("attendance_count"),
        F.count_if(ate()).alias("eat_count"),
        F.count_if(no_reply()).alias("no_reply_count"),
        F.max(F.when(played(), F.col("game_date"))).alias("last_played_date"),
    )


def season_over_season(ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare each player's game count and rank between the previous and current year.

    The rank is null for a year in which the player did not play.
    """
    year_filters = {
        "previous": in_timeframe(settings.previous_year),
        "current": in_timeframe(settings.current_year),
    }
    comparison = (
        ledger.filter(played() & (year_filters["previous"] | year_filters["current"]))
        .groupBy(*PLAYER_KEY)
        .agg(
            *(
                F.count_if(in_range).alias(f"{year}_count")
                for year, in_range in year_filters.items()
            )
        )
        .withColumn("count_change", F.col("current_count") - F.col("previous_count"))
    )
    for year in year_filters:
        count = F.col(f"{year}_count")
        rank_col = f"{year}_place"
        comparison = with_rank(
            comparison, ["league_id"], [count.desc(), "player"], rank_col
        )
        comparison = comparison.withColumn(rank_col, F.when(count > 0, F.col(rank_col)))
    return comparison


def season_champions(
    games: DataFrame, top_n: int = 3, season_start: date = DEFAULTS.season_start
) -> DataFrame:
    """Return the ``top_n`` winners per league and season by nights won, including ties.

    Ranks are computed from a histogram of win counts. The number of distinct counts is bounded by
    the nights in a season, whereas the number of tied winners is unbounded.
    """
    wins = (
        games.filter(held() & F.col("winner").isNotNull())
        .select(*NIGHT_KEY, "winner")
        .distinct()
    )
    winners = materialize_if_large(
        wins.withColumn("season", season_of(season_start))
        .groupBy(*SEASON_KEY, "winner")
        .agg(F.count("*").alias("win_count"))
    )
    rank_window = Window.partitionBy(*SEASON_KEY).orderBy(F.desc("win_count"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        winners.groupBy(*SEASON_KEY, "win_count").count().withColumn("win_rank", rank)
    )
    top_ranks = ranks.filter(F.col("win_rank") <= top_n).drop("count")
    return join_lookup(winners, top_ranks, [*SEASON_KEY, "win_count"])


def player_retention(
    ledger: DataFrame, season_start: date = DEFAULTS.season_start
) -> DataFrame:
    """Compute retention by cohort and season. A player's cohort is the first season they played."""
    player_seasons = ledger.filter(played()).select(
        *PLAYER_KEY, season_of(season_start).alias("season")
    )
    active_counts = (
        player_seasons.distinct()
        .withColumn("cohort", F.min("season").over(Window.partitionBy(*PLAYER_KEY)))
        .groupBy("league_id", "cohort", "season")
        .agg(F.count("*").alias("active_players"))
    )
    # The whole cohort is active in its first season, so the maximum equals the cohort size.
    cohort_size = F.max("active_players").over(
        Window.partitionBy("league_id", "cohort")
    )
    return active_counts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", F.col("active_players") / F.col("cohort_size")
    )


def season_venue_rollup(
    ledger: DataFrame, season_start: date = DEFAULTS.season_start
) -> DataFrame:
    """Roll up held nights, attendance, meals and players by venue, season, league and overall.

    Nights and players are distinct counts at every ``grain``. Both are pre-aggregated to the finest
    grain, so the rollup expands those rows instead of the full ledger. Each night and player
    belongs to a single league, so the grand total is the sum of the league totals.
    """
    held_rows = ledger.filter(held()).withColumn("season", season_of(season_start))
    group_cols = [*SEASON_KEY, "venue"]
    grouping_sets = [group_cols, SEASON_KEY, ["league_id"]]
    grain = F.lit(["venue", "season", "league"])[F.bit_count(F.grouping_id())].alias(
        "grain"
    )
    night_totals = (
        held_rows.select(*group_cols, "game_date")
        .distinct()
        .groupingSets(grouping_sets, *group_cols)
        .agg(grain, F.count_distinct("game_date").alias("game_count"))
    )
    player_totals = (
        held_rows.filter(played())
        .groupBy(*group_cols, "player")
        .agg(F.count("*").alias("games"), F.count_if(ate()).alias("meals"))
        .groupingSets(grouping_sets, *group_cols)
        .agg(
            grain,
            F.sum("games").alias("attendance_count"),
            F.sum("meals").alias("eat_count"),
            F.count_distinct("player").alias("player_count"),
        )
    )
    subtotals = night_totals.unionByName(player_totals, allowMissingColumns=True)
    target_grains = F.array_compact(
        F.array("grain", F.when(F.col("grain") == "league", "all"))
    )
    count_cols = ["game_count", "attendance_count", "eat_count", "player_count"]
    return (
        subtotals.withColumn("grain", F.explode(target_grains))
        .withColumn("league_id", F.when(F.col("grain") != "all", F.col("league_id")))
        .groupBy("grain", *group_cols)
        .agg(
            *(F.zeroifnull(F.sum(col_name)).alias(col_name) for col_name in count_cols)
        )
    )
