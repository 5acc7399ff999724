"""The ledger as a bipartite graph of players and games. A seat is one player in one game."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.participation import is_winner, played
from rollcall.operators.skew import with_group_totals
from rollcall.schemas import GAME_KEY, LEDGER_KEY, NIGHT_KEY

# Leagues with at most this many seats are processed in one task after one shuffle.
SMALL_LEAGUE_THRESHOLD = 100_000

# Night and winner identify a rated game: its winner plays in it and in no other game that night.
RATED_GAME_KEY = [*NIGHT_KEY, "winner"]


def seats(ledger: DataFrame) -> DataFrame:
    """Return one row per player and game played."""
    return ledger.filter(played()).select(*GAME_KEY, "player")


def rated_seats(df: DataFrame, small_leagues: bool = False) -> DataFrame:
    """Return the seats of games eligible for rating: at least two players, one of whom won.

    If ``small_leagues`` is set, the result is partitioned by league so that downstream per-game
    and per-player operations need no further shuffle.
    """
    with_winner = df.filter(F.col("winner").isNotNull()).withColumn("won", is_winner())
    if small_leagues:
        with_winner = with_winner.repartition("league_id")
    with_game_stats = with_group_totals(
        with_winner,
        GAME_KEY,
        small_leagues,
        field_size=F.count("*"),
        winner_played=F.max("won"),
    )
    rated = with_game_stats.filter(F.col("winner_played") & (F.col("field_size") > 1))
    return rated.select(*LEDGER_KEY, "winner", "field_size", "won")
