"""Streaming aggregations over ledger rows.

Sheets can arrive months late and must still count, so there is no watermark. State holds one
small row per player and season, or per league and night, never the raw ledger rows.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollcall.analytics.seasons import SEASON_KEY, season_attendance
from rollcall.config import DEFAULTS
from rollcall.operators.merging import BatchKeyFilter
from rollcall.reports.streaks import find_current_streaks, get_night_winners
from rollcall.schemas import NIGHT_KEY
from rollcall.sinks.releases import DraftRelease
from rollcall.streaming.delivery import publish_batches


def track_attendance(
    ledger_df: DataFrame,
    output: str,
    season_start: date = DEFAULTS.season_start,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``standings`` with each player's attendance by season."""

    def process_batch(release: DraftRelease, updates_df: DataFrame) -> None:
        release.upsert("standings", updates_df, [*SEASON_KEY, "player"])

    return publish_batches(
        season_attendance(ledger_df, season_start), output, process_batch, interval
    )


def track_streaks(
    ledger_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``streaks`` with each league's latest winner and current streak.

    A late sheet can extend or break a streak, so streaks are recomputed from the stored
    ``nights`` for every league in the micro-batch.
    """

    def process_batch(release: DraftRelease, updates_df: DataFrame) -> None:
        league_filter = BatchKeyFilter(
            release.upsert("nights", updates_df, NIGHT_KEY), ["league_id"]
        )
        nights_df = release.read("nights", league_filter)
        release.upsert("streaks", find_current_streaks(nights_df), ["league_id"])

    return publish_batches(
        get_night_winners(ledger_df), output, process_batch, interval
    )
