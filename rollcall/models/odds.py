"""Estimate each attendee's probability of winning a game.

A player's score is the ratio of their past wins to the wins expected by chance in the same games,
with ``prior`` added to both. Scores are normalized within each game to give probabilities. The
prior controls how much of a record is attributed to chance, and is tuned on pre-season games.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.analytics.seats import (
    RATED_GAME_KEY,
    SMALL_LEAGUE_THRESHOLD,
    rated_seats,
    seats,
)
from rollcall.config import DEFAULTS, Timeframe
from rollcall.functions.dates import in_timeframe
from rollcall.operators.skew import dispatch_by_league_size, with_group_totals
from rollcall.schemas import LEDGER_KEY, PLAYER_KEY
from rollcall.storage import materialize

# Candidate priors, from minimal smoothing to treating every outcome as random.
PRIORS = (0.5, 1, 2, 4, 8, 16, 64, 4096)

# Log-likelihood gain a prior must exceed to replace the baseline; smaller gains may be noise.
MIN_EVIDENCE = 2.0

_RECORD_COLUMNS = ["games", "wins", "lucky_wins"]


def winner_odds(
    ledger: DataFrame,
    season_start: date = DEFAULTS.season_start,
    small_league: int = SMALL_LEAGUE_THRESHOLD,
) -> DataFrame:
    """Predict ``p_win`` for every seat of a rated game on or after ``season_start``.

    Probabilities sum to 1 per game. For comparison, ``baseline`` is (wins + 1) / (games + 6),
    normalized the same way.
    """
    history = materialize(
        dispatch_by_league_size(
            seats(ledger),
            small_league,
            small=lambda df: _with_player_history(rated_seats(df, small_leagues=True)),
            large=lambda df: _with_player_history(rated_seats(df)),
        )
    )
    in_season = in_timeframe(Timeframe("odds", season_start))
    scores = {
        "baseline": _baseline_win_rate(),
        "p_win": _fit(history.filter(~in_season)),
    }
    totals = {name: F.sum(score) for name, score in scores.items()}
    season = with_group_totals(history.filter(in_season), RATED_GAME_KEY, **totals)
    probabilities = (
        (score / F.col(name)).alias(name) for name, score in scores.items()
    )
    return season.select(*LEDGER_KEY, "won", *probabilities)


def _with_player_history(rated: DataFrame) -> DataFrame:
    """Add the player's cumulative games, wins and expected wins from earlier dates to each seat."""
    player_window = Window.partitionBy(*PLAYER_KEY).orderBy("game_date")
    history_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    return rated.withColumns(
        {
            "games": F.count("*").over(history_window),
            "wins": F.count_if("won").over(history_window),
            "lucky_wins": F.zeroifnull(
                F.sum(1 / F.col("field_size")).over(history_window)
            ),
        }
    )


def _baseline_win_rate() -> Column:
    return (F.col("wins") + 1) / (F.col("games") + 6)


def _fit(training: DataFrame) -> Column:
    """Select the score expression that maximizes the training likelihood, in a single pass."""
    scores = [_baseline_win_rate()]
    scores += [
        (F.col("wins") + prior) / (F.col("lucky_wins") + prior) for prior in PRIORS
    ]
    # Keep the winner's history under the same column names so each expression scores the winner.
    games = training.groupBy(*RATED_GAME_KEY).agg(
        F.array(*map(F.sum, scores)).alias("field_forms"),
        *(
            F.max(F.when(F.col("won"), F.col(name))).alias(name)
            for name in _RECORD_COLUMNS
        ),
    )
    log_losses = (
        F.log(F.col("field_forms")[i] / score) for i, score in enumerate(scores)
    )
    total_losses = list(
        games.agg(*(F.zeroifnull(F.sum(loss)) for loss in log_losses)).first()
    )
    total_losses[0] -= MIN_EVIDENCE
    return scores[total_losses.index(min(total_losses))]
