"""Queries for game summaries, player statistics and co-attendance."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.analytics import circles, players
from rollcall.analytics.head_to_head import head_to_head as count_meetings
from rollcall.config import DEFAULTS, Settings
from rollcall.operators import totals
from rollcall.plans.common import TAGGED_LEDGER_SQL
from rollcall.sources.tables import read_table


def game_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per game with reply, attendance and meal counts."""
    return totals.summarize_games(read_table(spark, tables, "game_ledger"))


GAME_SUMMARY_SQL = """
SELECT league_id, game_date, venue, game_on, winner, count(*) AS listed_count,
       count(*) FILTER (attend) AS yes_count, count(*) FILTER (NOT attend) AS no_count,
       count(*) FILTER (attend IS NULL) AS no_reply_count,
       count(*) FILTER (attend AND eat) AS meal_count,
       count(*) FILTER (attend AND player = winner) > 0 AS winner_attended
FROM game_ledger GROUP BY league_id, game_date, venue, game_on, winner
"""


def player_scorecard(
    spark: SparkSession, tables: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize replies, meals, wins, hosting and recency per player and timeframe."""
    ledger = read_table(spark, tables, "game_ledger")
    timeframes = settings.timeframes
    return players.player_scorecard(
        totals.compute_player_totals(ledger, timeframes), ledger, timeframes
    )


PLAYER_SCORECARD_SQL = f"""
WITH mentions AS (
  SELECT league_id, timeframe, game_date, attend, eat, unnest([player, winner, venue]) AS name,
         unnest(['listed', 'won', 'hosted']) AS part
  FROM ({TAGGED_LEDGER_SQL}) WHERE game_on)
SELECT league_id, timeframe, name AS player, count(*) FILTER (part = 'listed') AS listed_count,
       count(*) FILTER (part = 'listed' AND attend) AS attendance_count,
       count(*) FILTER (part = 'listed' AND NOT attend) AS decline_count,
       count(*) FILTER (part = 'listed' AND attend IS NULL) AS no_reply_count,
       count(*) FILTER (part = 'listed' AND attend AND eat) AS eat_count,
       count(DISTINCT game_date) FILTER (part = 'won') AS win_count,
       count(DISTINCT game_date) FILTER (part = 'hosted') AS host_count,
       max(game_date) FILTER (part = 'listed' AND attend) AS last_played_date,
       max(game_date) FILTER (part = 'won') AS last_win_date
FROM mentions WHERE name IS NOT NULL GROUP BY ALL HAVING listed_count + win_count > 0
"""


def attendance_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each player's longest and current streaks of consecutive games attended."""
    return players.attendance_streaks(read_table(spark, tables, "game_ledger"))


ATTENDANCE_STREAKS_SQL = """
WITH listed AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, player ORDER BY game_date DESC) AS age
  FROM game_ledger WHERE game_on),
came AS (
  SELECT *, age - row_number() OVER (PARTITION BY league_id, player ORDER BY age) AS run
  FROM listed WHERE attend),
runs AS (
  SELECT league_id, player, run, count(*) AS n, min(game_date) AS start_date,
         max(game_date) AS end_date
  FROM came GROUP BY ALL)
SELECT league_id, player, n AS longest_run, start_date, end_date,
       max(if(run = 0, n, 0)) OVER (PARTITION BY league_id, player) AS current_run
FROM runs QUALIFY row_number() OVER (PARTITION BY league_id, player ORDER BY n DESC, start_date) = 1
"""


def player_form_history(spark: SparkSession, tables: str) -> DataFrame:
    """Compute running totals, recent form and games since the last win per player and game."""
    return players.player_form_history(read_table(spark, tables, "game_ledger"))


PLAYER_FORM_HISTORY_SQL = """
WITH plays AS (
  SELECT league_id, player, game_date, winner IS NOT DISTINCT FROM player AS won,
         row_number() OVER (PARTITION BY league_id, player ORDER BY game_date) AS n
  FROM game_ledger WHERE game_on AND attend)
SELECT league_id, player, p.game_date, count(*) AS games_to_date,
       count(*) FILTER (e.won) AS wins_to_date,
       count(*) FILTER (p.game_date - e.game_date < 91) AS recent_games,
       count(*) FILTER (p.game_date - e.game_date < 91 AND e.won) AS recent_wins,
       count(*) - max(if(e.won, e.n, 0)) AS games_since_win,
       min(nullif(p.game_date - e.game_date, 0)) AS days_since_previous
FROM plays p JOIN plays e USING (league_id, player) WHERE e.n <= p.n
GROUP BY league_id, player, p.game_date
"""


def host_advantage(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each host's home and away win rates."""
    return players.host_advantage(read_table(spark, tables, "game_ledger"))


HOST_ADVANTAGE_SQL = """
SELECT *, home_wins / home_games AS home_rate, away_wins / nullif(away_games, 0) AS away_rate
FROM (SELECT league_id, player, count(*) FILTER (venue = player) AS home_games,
             count(*) FILTER (venue = player AND winner = player) AS home_wins,
             count(*) FILTER (venue <> player) AS away_games,
             count(*) FILTER (venue <> player AND winner = player) AS away_wins
      FROM game_ledger WHERE game_on AND attend GROUP BY ALL)
WHERE home_games > 0
"""

# Self-join producing all ordered pairs of attendees per game, including self-pairs.
_MEETINGS_SQL = """
SELECT league_id, game_date, a.winner, a.player AS player_a, b.player AS player_b
FROM game_ledger a JOIN game_ledger b USING (league_id, game_date, game_on, attend)
WHERE game_on AND attend
  AND a.venue IS NOT DISTINCT FROM b.venue AND a.winner IS NOT DISTINCT FROM b.winner
"""


def head_to_head(spark: SparkSession, tables: str) -> DataFrame:
    """Return the game count, wins and last game date for each pair that has played together."""
    return count_meetings(read_table(spark, tables, "game_ledger"))


HEAD_TO_HEAD_SQL = f"""
SELECT league_id, player_a, player_b, count(*) AS games_together,
       count(*) FILTER (winner = player_a) AS a_wins, count(*) FILTER (winner = player_b) AS b_wins,
       max(game_date) AS last_met
FROM ({_MEETINGS_SQL}) WHERE player_a < player_b GROUP BY ALL
"""


def player_circles(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components (circles) of each league's co-attendance graph."""
    return circles.player_circles(read_table(spark, tables, "game_ledger"))


PLAYER_CIRCLES_SQL = f"""
WITH RECURSIVE links AS (SELECT DISTINCT league_id, player_a, player_b FROM ({_MEETINGS_SQL})),
reach(league_id, player, other) AS (
  FROM links
  UNION
  SELECT r.league_id, player, player_b
  FROM reach r JOIN links l ON l.league_id = r.league_id AND player_a = other)
SELECT league_id, player, min(other) AS circle, count(*) AS circle_size FROM reach GROUP BY ALL
"""
