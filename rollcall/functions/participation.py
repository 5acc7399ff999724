"""Ledger row predicates shared by the reports.

``attend`` and ``eat`` are nullable booleans. Null means no reply and is never treated as true.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def held() -> Column:
    """Return whether the game was held."""
    return F.col("game_on")


def cancelled() -> Column:
    """Return whether the game was cancelled."""
    return ~held()


def played() -> Column:
    """Return whether the game was held and the player attended."""
    return held() & F.col("attend")


def declined() -> Column:
    """Return whether the game was held and the player declined."""
    return held() & ~F.col("attend")


def no_reply() -> Column:
    """Return whether the game was held and the player did not reply."""
    return held() & F.col("attend").isNull()


def ate() -> Column:
    """Return whether the player played and had a meal."""
    return played() & F.col("eat")


def is_winner() -> Column:
    """Return whether the player is the winner; false if no winner is recorded."""
    return F.col("player").eqNullSafe(F.col("winner"))


def is_host() -> Column:
    """Return whether the venue matches the player's name; false if no venue is recorded."""
    return F.col("player").eqNullSafe(F.col("venue"))
