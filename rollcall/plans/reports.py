"""The standard reports on the stored ledger, one query each."""

from pyspark.sql import Column, DataFrame, SparkSession

from rollcall.config import DEFAULTS, Settings
from rollcall.functions.participation import ate, no_reply, played
from rollcall.operators.totals import (
    summarize_games,
    compute_attendance_bitmaps,
    compute_player_totals,
)
from rollcall.operators.venues import INSIDE, OUTSIDE
from rollcall.plans.common import TAGGED_LEDGER_SQL, TIMEFRAMES_SQL
from rollcall.plans.preparation import TAG_TIMEFRAMES_SQL
from rollcall.reports import exposure, leaderboards, recency, shares
from rollcall.sources.tables import read_table, read_tables


def _read_player_totals(
    spark: SparkSession, tables: str, among: Column, settings: Settings
) -> DataFrame:
    """Compute player totals, filtering by ``among`` first to allow predicate pushdown."""
    return compute_player_totals(
        read_table(spark, tables, "game_ledger").filter(among), settings.timeframes
    )


def _leaderboard_sql(name: str, metric_col: str, agg_expr: str, condition: str) -> str:
    return f"""
SELECT *, row_number() OVER (
         PARTITION BY league_id, timeframe ORDER BY {metric_col} DESC, {name} NULLS FIRST) AS place
FROM (SELECT league_id, timeframe, {name}, {agg_expr} AS {metric_col}
      FROM ({TAGGED_LEDGER_SQL}) t WHERE game_on AND {condition} GROUP BY ALL)
"""


def attendance_count(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank players by games played."""
    return leaderboards.attendance_count(
        _read_player_totals(spark, tables, played(), settings)
    )


ATTENDANCE_COUNT_SQL = _leaderboard_sql(
    "player", "attendance_count", "count(*)", "attend"
)


def period_attendance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank players by games played in each custom report period."""
    ledger, periods = read_tables(spark, tables, "game_ledger", "report_periods")
    return leaderboards.rank_period_attendance(ledger, periods)


PERIOD_ATTENDANCE_SQL = f"""
SELECT *, row_number() OVER (
         PARTITION BY league_id, period_id ORDER BY attendance_count DESC, player) AS place
FROM (SELECT league_id, period_id, timeframe, player, count(*) AS attendance_count
      FROM ({TAG_TIMEFRAMES_SQL}) WHERE game_on AND attend GROUP BY ALL)
"""


def no_reply_count(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank players by unanswered invitations."""
    return leaderboards.no_reply_count(
        _read_player_totals(spark, tables, no_reply(), settings)
    )


NO_REPLY_COUNT_SQL = _leaderboard_sql(
    "player", "no_reply_count", "count(DISTINCT game_date)", "attend IS NULL"
)


def eat_count(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank players by games at which they both played and ate."""
    return leaderboards.eat_count(_read_player_totals(spark, tables, ate(), settings))


EAT_COUNT_SQL = _leaderboard_sql("player", "eat_count", "count(*)", "attend AND eat")


def time_played(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank players by time played, in days and hours."""
    totals = _read_player_totals(spark, tables, played(), settings)
    return leaderboards.time_played(
        leaderboards.attendance_count(totals), settings.hours_per_game
    )


TIME_PLAYED_SQL = f"""
SELECT * EXCLUDE (place),
       CASE WHEN hours_played < 24 THEN hours_played || ' hours'
            WHEN hours_played % 24 = 0 THEN (hours_played // 24) || ' days'
            ELSE (hours_played // 24) || ' days and ' || (hours_played % 24) || ' hours'
       END AS time_played, place
FROM ({_leaderboard_sql("player", "hours_played", "4 * count(*)", "attend")})
"""


def host_count(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank venues by nights hosted."""
    return leaderboards.host_count(
        read_table(spark, tables, "game_ledger"), settings.timeframes
    )


HOST_COUNT_SQL = _leaderboard_sql(
    "venue", "host_count", "count(DISTINCT game_date)", "true"
)


def win_count(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank winners by nights won."""
    return leaderboards.win_count(
        read_table(spark, tables, "game_ledger"), settings.timeframes
    )


WIN_COUNT_SQL = _leaderboard_sql(
    "winner", "win_count", "count(DISTINCT game_date)", "true"
)


def win_count_outside(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank winners by nights won outside the league's home area."""
    ledger, venue_lists = read_tables(spark, tables, "game_ledger", "venue_lists")
    return leaderboards.win_count_in_zone(
        ledger, venue_lists, OUTSIDE, settings.timeframes
    )


WIN_COUNT_OUTSIDE_SQL = _leaderboard_sql(
    "winner", "win_count", "count(DISTINCT game_date)", "zone = 'outside'"
)


def win_count_inside(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank winners by nights won inside the league's home area."""
    ledger, venue_lists = read_tables(spark, tables, "game_ledger", "venue_lists")
    return leaderboards.win_count_in_zone(
        ledger, venue_lists, INSIDE, settings.timeframes
    )


WIN_COUNT_INSIDE_SQL = _leaderboard_sql(
    "winner", "win_count", "count(DISTINCT game_date)", "zone = 'inside'"
)


def win_rate(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank players by wins as a percentage of games played."""
    ledger = read_table(spark, tables, "game_ledger")
    totals = compute_player_totals(ledger.filter(played()), settings.timeframes)
    return leaderboards.win_rate(totals, ledger, settings.timeframes)


WIN_RATE_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY league_id, timeframe
                             ORDER BY win_pct DESC, attendance_count DESC, player) AS place
FROM (SELECT a.* EXCLUDE (place), coalesce(w.win_count, 0) AS win_count,
             round(coalesce(w.win_count, 0) / attendance_count * 100, 1) AS win_pct
      FROM ({ATTENDANCE_COUNT_SQL}) a LEFT JOIN ({WIN_COUNT_SQL}) w
        ON w.league_id = a.league_id AND w.timeframe = a.timeframe AND winner = player)
"""


def avg_players_by_venue(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank venues by the mean number of players on the nights they hosted."""
    games = summarize_games(read_table(spark, tables, "game_ledger"))
    return leaderboards.avg_players_by_venue(games, settings.timeframes)


AVG_PLAYERS_BY_VENUE_SQL = f"""
WITH turnouts AS (
  SELECT league_id, game_date, count(*) AS n FROM game_ledger WHERE game_on AND attend
  GROUP BY ALL),
hosted AS (
  SELECT DISTINCT league_id, timeframe, venue, game_date FROM ({TAGGED_LEDGER_SQL}) WHERE game_on)
SELECT *, row_number() OVER (PARTITION BY league_id, timeframe
                             ORDER BY avg_player_count DESC, venue NULLS FIRST) AS place
FROM (SELECT league_id, timeframe, venue,
             ((20 * sum(n) + count(*)) // (2 * count(*)))::DOUBLE / 10 AS avg_player_count
      FROM hosted JOIN turnouts USING (league_id, game_date) GROUP BY ALL)
"""


def _share_sql(among: str, label: str, condition: str, other_label: str) -> str:
    return f"""
SELECT *, round(games_{label} / nullif(total_games, 0) * 100, 1) AS {label}_pct,
       round(games_{other_label} / nullif(total_games, 0) * 100, 1) AS {other_label}_pct
FROM (SELECT league_id, timeframe, count(DISTINCT game_date) AS total_games,
             count(DISTINCT game_date) FILTER ({condition}) AS games_{label},
             count(DISTINCT game_date) FILTER (NOT ({condition})) AS games_{other_label}
      FROM (SELECT league_id, unnest((SELECT list(timeframe) FROM ({TIMEFRAMES_SQL}))) AS timeframe
            FROM (SELECT DISTINCT league_id FROM game_ledger))
      LEFT JOIN (FROM ({TAGGED_LEDGER_SQL}) WHERE {among}) USING (league_id, timeframe)
      GROUP BY ALL)
"""


def games_held_share(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the counts and percentages of recorded nights that were held and cancelled."""
    return shares.games_held_share(
        read_table(spark, tables, "game_ledger"), settings.timeframes
    )


GAMES_HELD_SHARE_SQL = _share_sql("true", "on", "game_on", "off")


def zone_share(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the counts and percentages of nights held inside and outside the home area."""
    ledger, venue_lists = read_tables(spark, tables, "game_ledger", "venue_lists")
    return shares.zone_share(ledger, venue_lists, settings.timeframes)


ZONE_SHARE_SQL = _share_sql("game_on", "inside", "zone = 'inside'", "outside")


def _attended_with_anchor_sql(anchor_col: str) -> str:
    return f"""attend AND game_date IN (
  SELECT game_date FROM game_ledger JOIN leagues USING (league_id)
  WHERE league_id = t.league_id AND game_on AND attend AND player = {anchor_col})"""


def co_attendance(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank players by weighted co-attendance with the league's first anchor player."""
    ledger, leagues = read_tables(spark, tables, "game_ledger", "leagues")
    bitmaps = compute_attendance_bitmaps(ledger, settings.timeframes)
    return exposure.co_attendance(
        bitmaps, leagues, "first_anchor", settings.first_anchor_weight
    )


CO_ATTENDANCE_SQL = _leaderboard_sql(
    "player", "exposure", "3 * count(*)", _attended_with_anchor_sql("first_anchor")
)


def co_attendance_second(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank players by weighted co-attendance with the league's second anchor player."""
    ledger, leagues = read_tables(spark, tables, "game_ledger", "leagues")
    bitmaps = compute_attendance_bitmaps(ledger, settings.timeframes)
    return exposure.co_attendance(
        bitmaps, leagues, "second_anchor", settings.second_anchor_weight
    )


CO_ATTENDANCE_SECOND_SQL = _leaderboard_sql(
    "player", "exposure", "5 * count(*)", _attended_with_anchor_sql("second_anchor")
)


def venue_exposure(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank players by weighted attendance at the league's featured venue."""
    ledger, leagues = read_tables(spark, tables, "game_ledger", "leagues")
    return exposure.venue_exposure(
        ledger, leagues, settings.venue_weight, settings.timeframes
    )


VENUE_EXPOSURE_SQL = _leaderboard_sql(
    "player",
    "exposure",
    "2 * count(*)",
    "attend AND venue = (SELECT featured_venue FROM leagues WHERE league_id = t.league_id)",
)


def last_played(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank players by time since their last game, longest absence first."""
    ledger = read_table(spark, tables, "game_ledger")
    totals = compute_player_totals(ledger.filter(played()), settings.timeframes)
    return recency.last_played(totals, ledger, settings.timeframes)


LAST_PLAYED_SQL = f"""
WITH dated AS (
  SELECT *, max(game_date) OVER (PARTITION BY league_id, timeframe) AS latest
  FROM ({TAGGED_LEDGER_SQL}) WHERE game_on)
SELECT *, days_since / 7 AS weeks_since, row_number() OVER (
         PARTITION BY league_id, timeframe ORDER BY last_played_date, player) AS place
FROM (SELECT league_id, timeframe, player, max(game_date) AS last_played_date,
             min(latest - game_date) AS days_since
      FROM dated WHERE attend GROUP BY ALL)
"""


def last_win(spark: SparkSession, tables: str) -> DataFrame:
    """Return each winner's latest win date and the days from it to the league's latest game."""
    return recency.last_win(read_table(spark, tables, "game_ledger"))


LAST_WIN_SQL = """
WITH dated AS (
  SELECT *, max(game_date) OVER (PARTITION BY league_id) AS latest FROM game_ledger WHERE game_on)
SELECT *, row_number() OVER (
         PARTITION BY league_id ORDER BY last_win_date DESC, winner NULLS FIRST) AS place
FROM (SELECT league_id, winner, max(game_date) AS last_win_date,
             min(latest - game_date) AS days_since
      FROM dated GROUP BY ALL)
"""
