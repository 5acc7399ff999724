"""Select ledger rows by participation state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.participation import ate, cancelled, held, no_reply, played
from rollcall.schemas import LEDGER_KEY


def explode_participation_states(ledger: DataFrame, leagues: DataFrame) -> DataFrame:
    """Return one row per ledger key and matching participation ``state``."""
    state_conditions = {
        "held": held(),
        "cancelled": cancelled(),
        "played": played(),
        "ate": ate(),
        "no_reply": no_reply(),
        "played_at_venue": played() & (F.col("venue") == F.col("featured_venue")),
        "anchor_played": played() & (F.col("player") == F.col("first_anchor")),
    }
    matched_states = F.array(
        *(F.when(condition, state) for state, condition in state_conditions.items())
    )
    joined = ledger.join(leagues, "league_id", "left")
    return joined.select(*LEDGER_KEY, F.explode(matched_states).alias("state")).dropna(
        subset="state"
    )
