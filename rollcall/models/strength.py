"""Rate players by their wins, adjusted for the number and strength of their opponents.

A player's win probability is modeled as their share of the field's total strength. Strengths are
fitted with the minorization-maximization (MM) algorithm (Hunter, 2004), using a prior that keeps
new players near 1::

    strength = (1 + wins) / (1 + sum over the player's games of 1 / the field's total strength)
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.analytics.seats import RATED_GAME_KEY, rated_seats, seats
from rollcall.operators.skew import dispatch_by_league_size, join_lookup
from rollcall.schemas import PLAYER_KEY
from rollcall.storage import materialize

NUM_ITERATIONS = 20

# Leagues with up to this many seats are fitted in a single task. This takes a few seconds and
# avoids several shuffles per iteration.
SMALL_LEAGUE_THRESHOLD = 1_000_000

_RATINGS_SCHEMA = "league_id BIGINT, player STRING, rated_games BIGINT, rated_wins BIGINT, strength DOUBLE"


def player_strength(
    ledger: DataFrame,
    num_iterations: int = NUM_ITERATIONS,
    small_league: int = SMALL_LEAGUE_THRESHOLD,
) -> DataFrame:
    """Return each rated player's games, wins and ``strength``, fitted iteratively starting at 1."""

    def fit_league(league: pa.Table) -> pa.Table:
        return _fit_in_memory(league, num_iterations)

    def fit_small_leagues(df: DataFrame) -> DataFrame:
        rated = rated_seats(df, small_leagues=True).drop("field_size")
        return rated.groupBy("league_id").applyInArrow(fit_league, _RATINGS_SCHEMA)

    def fit_large_leagues(df: DataFrame) -> DataFrame:
        return _fit_by_joins(materialize(rated_seats(df)), num_iterations)

    return dispatch_by_league_size(
        seats(ledger), small_league, fit_small_leagues, fit_large_leagues
    )


def _fit_by_joins(rated: DataFrame, num_iterations: int) -> DataFrame:
    """Run each iteration as two joins and two aggregations on surrogate game and player keys."""
    players = _with_surrogate_key(
        rated.groupBy(*PLAYER_KEY).agg(
            F.count("*").alias("rated_games"), F.count_if("won").alias("rated_wins")
        ),
        "player_no",
    )
    games = _with_surrogate_key(rated.filter("won").select(*RATED_GAME_KEY), "game_no")
    joined = rated.join(players, PLAYER_KEY).join(games, RATED_GAME_KEY)
    keyed_seats = materialize(joined.select("player_no", "game_no", "won"))

    new_strength = (1 + F.count_if("won")) / (1 + F.sum(1 / F.col("field_strength")))
    ratings = players.select("player_no", F.lit(1.0).alias("strength"))
    for _ in range(num_iterations):
        game_totals = (
            keyed_seats.join(ratings, "player_no")
            .groupBy("game_no")
            .agg(F.sum("strength").alias("field_strength"))
        )
        with_totals = join_lookup(keyed_seats, game_totals, ["game_no"])
        ratings = materialize(
            with_totals.groupBy("player_no").agg(new_strength.alias("strength"))
        )
    return players.join(ratings, "player_no").drop("player_no")


def _with_surrogate_key(df: DataFrame, key_column: str) -> DataFrame:
    """Add a unique id column and materialize it, since generated ids can change on recomputation."""
    return materialize(df.withColumn(key_column, F.monotonically_increasing_id()))


def _fit_in_memory(league: pa.Table, num_iterations: int) -> pa.Table:
    names = league["player"].combine_chunks().dictionary_encode()
    player_idx = names.indices.to_numpy()
    winner_idx = (
        league["winner"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    day = league["game_date"].to_numpy().astype(np.int64)
    _, game_idx = np.unique(day * len(league) + winner_idx, return_inverse=True)

    wins = np.bincount(player_idx, weights=league["won"].to_numpy())
    strength = np.ones(len(wins))
    for _ in range(num_iterations):
        field_strength = np.bincount(game_idx, weights=strength[player_idx])
        strength = (1 + wins) / (
            1 + np.bincount(player_idx, weights=1 / field_strength[game_idx])
        )
    return pa.table(
        {
            "league_id": pa.repeat(league["league_id"][0], len(wins)),
            "player": names.dictionary,
            "rated_games": np.bincount(player_idx),
            "rated_wins": wins.astype(np.int64),
            "strength": strength,
        }
    )
