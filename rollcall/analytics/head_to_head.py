"""Head-to-head game and win counts for pairs of players."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.analytics.seats import seats
from rollcall.operators.skew import dispatch_by_league_size, join_lookup
from rollcall.schemas import GAME_KEY
from rollcall.storage import materialize

# Leagues with at most this many seats plus matchups are processed in one task after one shuffle.
SMALL_LEAGUE_THRESHOLD = 1_000_000

# Approximate number of players per tile (a hash bucket of a game's players).
TILE_SIZE = 256


def head_to_head(
    ledger: DataFrame,
    small_league: int = SMALL_LEAGUE_THRESHOLD,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return one row per pair of players who shared a game, with ``player_a`` < ``player_b``.

    Pairs are generated only within a game, so every pair contributes to the result. They are
    partially aggregated in the task that generates them.
    """

    def process_small_leagues(df: DataFrame) -> DataFrame:
        return _count_matchups(
            df.repartition("league_id").withColumn("tiles", F.lit(1))
        )

    def process_large_leagues(df: DataFrame) -> DataFrame:
        tile_counts = df.groupBy(*GAME_KEY).agg(
            F.ceil(F.count("*") / tile_size).alias("tiles")
        )
        large_games = materialize(tile_counts.filter(F.col("tiles") > 1))
        return _count_matchups(
            join_lookup(df, large_games, GAME_KEY, "left").fillna({"tiles": 1})
        )

    participants = seats(ledger)
    game_sizes = participants.groupBy(*GAME_KEY).agg(F.count("*").alias("n"))
    league_sizes = game_sizes.groupBy("league_id").agg(
        F.sum(F.col("n") * (F.col("n") + 1) / 2).alias("count")
    )
    return dispatch_by_league_size(
        participants,
        small_league,
        process_small_leagues,
        process_large_leagues,
        sizes=league_sizes,
    )


def _count_matchups(df: DataFrame) -> DataFrame:
    """Count matchups by pairing a game's players within each tile and across each pair of tiles."""
    tiled = df.withColumn("tile", F.pmod(F.xxhash64("player"), "tiles")).withColumn(
        "other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    lineups = tiled.groupBy(
        *GAME_KEY,
        F.least("tile", "other_tile").alias("low_tile"),
        F.greatest("tile", "other_tile").alias("high_tile"),
    ).agg(F.sort_array(F.collect_list(F.struct("player", "tile"))).alias("lineup"))
    remaining_players = F.slice("lineup", F.col("position") + 2, F.size("lineup"))
    matchups = (
        lineups.select("*", F.posexplode("lineup").alias("position", "a"))
        .withColumn("b", F.explode(remaining_players))
        .filter(
            (F.col("low_tile") == F.col("high_tile"))
            | (F.col("a.tile") != F.col("b.tile"))
        )
        .withColumns({"player_a": F.col("a.player"), "player_b": F.col("b.player")})
    )
    return matchups.groupBy("league_id", "player_a", "player_b").agg(
        F.count("*").alias("games_together"),
        F.count_if(F.col("winner") == F.col("player_a")).alias("a_wins"),
        F.count_if(F.col("winner") == F.col("player_b")).alias("b_wins"),
        F.max("game_date").alias("last_met"),
    )
