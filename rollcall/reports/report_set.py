"""The full set of reports that a league receives."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollcall.concurrency import run_concurrently
from rollcall.config import DEFAULTS, Settings
from rollcall.operators.sizing import materialize_if_large
from rollcall.operators.totals import (
    summarize_games,
    aggregate_player_blocks,
    compute_attendance_bitmaps,
    compute_player_totals,
)
from rollcall.operators.venues import INSIDE, OUTSIDE, with_venue_zone
from rollcall.reports import attributes, export, exposure, leaderboards, recency, shares
from rollcall.storage import COMPACT_CODEC, materialize


@dataclass(frozen=True)
class ReportSet:
    """The reports in the order in which they are presented, and what they were made from."""

    by_name: dict[str, DataFrame]
    games: DataFrame
    members: DataFrame
    leagues: DataFrame
    settings: Settings


def build_report_set(
    ledger: DataFrame,
    leagues: DataFrame,
    venue_lists: DataFrame,
    members: DataFrame,
    settings: Settings = DEFAULTS,
) -> ReportSet:
    """All 22 reports.

    The reports share two stored reductions of the ledger, by player and by game, and the players'
    and winners' totals of those. Only the export and the venue exposure read the ledger itself.
    """
    spans = settings.timeframes
    blocks, games = run_concurrently(
        ledger.sparkSession,
        lambda: _materialize_clustered(
            aggregate_player_blocks(ledger, spans), "player"
        ),
        lambda: _materialize_clustered(
            with_venue_zone(summarize_games(ledger), venue_lists), "venue"
        ),
    )
    totals, winners = run_concurrently(
        ledger.sparkSession,
        lambda: _materialize_clustered(
            compute_player_totals(ledger, spans, blocks), "player"
        ),
        lambda: _materialize_clustered(
            leaderboards.compute_winner_totals(games, venue_lists, spans), "winner"
        ),
    )
    nights = compute_attendance_bitmaps(ledger, spans, blocks)
    attendance = materialize_if_large(leaderboards.attendance_count(totals))
    wins = winners.withColumnRenamed("nights", "win_count")
    builders = {
        "raw_export": lambda: export.raw_export(ledger, spans),
        "attendance_count": lambda: attendance,
        "host_count": lambda: leaderboards.host_count(games, spans),
        "win_count": lambda: leaderboards.win_count(games, spans, winners),
        "win_count_outside": lambda: leaderboards.win_count_in_zone(
            games, venue_lists, OUTSIDE, spans, winners
        ),
        "win_count_inside": lambda: leaderboards.win_count_in_zone(
            games, venue_lists, INSIDE, spans, winners
        ),
        "win_rate": lambda: leaderboards.win_rate(totals, games, spans, wins),
        "last_win": lambda: recency.last_win(games),
        "time_played": lambda: leaderboards.time_played(
            attendance, settings.hours_per_game
        ),
        "no_reply_count": lambda: leaderboards.no_reply_count(totals),
        "avg_players_by_venue": lambda: leaderboards.avg_players_by_venue(games, spans),
        "games_held_share": lambda: shares.games_held_share(games, spans),
        "zone_share": lambda: shares.zone_share(games, venue_lists, spans),
        "attribute_ranking_desc": lambda: attributes.attribute_ranking_desc(members),
        "attribute_ranking_asc": lambda: attributes.attribute_ranking_asc(members),
        "last_played": lambda: recency.last_played(totals, games, spans, winners),
        "attribute_count_ranking": lambda: attributes.attribute_count_ranking(members),
        "attribute_group_totals": lambda: attributes.attribute_group_totals(members),
        "eat_count": lambda: leaderboards.eat_count(totals),
        "co_attendance": lambda: exposure.co_attendance(
            nights, leagues, "first_anchor", settings.first_anchor_weight
        ),
        "venue_exposure": lambda: exposure.venue_exposure(
            ledger, leagues, settings.venue_weight, spans
        ),
        "co_attendance_second": lambda: exposure.co_attendance(
            nights, leagues, "second_anchor", settings.second_anchor_weight
        ),
    }
    # Placing the rows of a large report runs jobs, so the reports are built side by side.
    reports = dict(
        zip(builders, run_concurrently(ledger.sparkSession, *builders.values()))
    )
    for name, words in settings.captions.items():
        reports[name] = exposure.with_captions(reports[name], *words)
    return ReportSet(reports, games, members, leagues, settings)


def _materialize_clustered(reduction: DataFrame, name: str) -> DataFrame:
    """Store like rows side by side, which shrinks the files and every shuffle made from them."""
    return materialize(reduction.sortWithinPartitions("league_id", name), COMPACT_CODEC)
